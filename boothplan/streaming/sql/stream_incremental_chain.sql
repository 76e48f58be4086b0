-- The mart table once all result rows have arrived.
SELECT source_sheet_name, trim(facility_name, ' ') AS facility_name, event_date, actual_value
FROM facility_actuals
