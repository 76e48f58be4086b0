-- The typed rows of the facility limit sheets.
-- uses: master_sheet_rows
SELECT sheet_id, row_no,
    numbers['施設コード'] AS facility_code,
    texts['施設名'] AS facility_name,
    texts['月当たりの開催上限'] AS monthly_event_limit,
    texts['稼働曜日'] AS operating_days
FROM master_sheet_rows
WHERE sheet_name = 'facility_limits'
