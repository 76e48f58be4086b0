-- Result rows from the cells that are status words or were stored as numbers.
-- uses: result_sheet_cells
SELECT sheet_name AS source_sheet_name,
    regional_office_name, branch_office_name, facility_name, floor_label, space_name, area_raw,
    helper_company_name, staff_count_raw, start_date, end_date, event_date,
    CASE WHEN is_number THEN cell::DOUBLE WHEN bare = 'なし' THEN 0 END AS actual_value
FROM (
    SELECT *, regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS bare,
        list_contains(number_days, day_no) AND regexp_full_match(cell, '[+-]?[0-9]{1,18}(\.[0-9]+)?') AS is_number
    FROM result_sheet_cells
    WHERE is_latest_of_name AND facility_name <> '' AND event_date IS NOT NULL
)
WHERE is_number OR bare IN ('＠', '@', '中止', '確認中', 'なし')
