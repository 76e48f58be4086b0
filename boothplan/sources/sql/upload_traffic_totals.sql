-- The typed rows of the yearly traffic sheets.
-- uses: master_sheet_rows
SELECT sheet_id, row_no,
    numbers['No'] AS facility_code,
    texts['施設名'] AS facility_name,
    numbers['全日|TTL'] AS foot_traffic_total
FROM master_sheet_rows
WHERE sheet_name = 'traffic_totals' AND list_contains(filled, 'No')
