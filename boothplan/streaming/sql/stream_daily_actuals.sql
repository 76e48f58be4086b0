-- The daily results once all result rows have arrived.
-- uses: daily_actuals
SELECT facility_code, facility_name, calendar_date, date_flag, actual FROM daily_actuals
