-- The rows of the name mapping sheets.
-- uses: master_sheet_rows
SELECT sheet_id, row_no,
    texts['original_name'] AS original_name,
    texts['mapped_name'] AS mapped_name
FROM master_sheet_rows
WHERE sheet_name = 'name_mappings' AND list_contains(filled, 'original_name')
