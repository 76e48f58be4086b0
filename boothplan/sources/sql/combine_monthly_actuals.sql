-- The cleansed result rows of each month's latest upload.
-- uses: result_sheet_cells
SELECT month_key AS source_sheet_name,
    regional_office_name, branch_office_name, facility_name, floor_label, space_name, area_raw,
    helper_company_name, staff_count_raw, start_date, end_date, event_date, actual_value
FROM result_sheet_cells
WHERE is_latest AND outcome IN ('status', 'zero_word', 'number')
