-- The typed rows of the cost sheets.
-- uses: master_sheet_rows
SELECT sheet_id, row_no,
    texts['施設名'] AS facility_name,
    numbers['CPA'] AS cpa
FROM master_sheet_rows
WHERE sheet_name = 'target_cpa'
