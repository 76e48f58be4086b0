-- The rows of each month's latest upload.
-- uses: result_sheet_rows, result_sheet_cells
SELECT row_id, month_key, entry_number AS entry_no, facility_name, start_date, end_date,
    (SELECT count(event_date) FROM result_sheet_cells c WHERE c.row_id = r.row_id)::INT AS filled_days
FROM result_sheet_rows r
WHERE is_latest AND is_named
