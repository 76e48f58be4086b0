-- The cells of the latest uploads by what cleansing does with them.
-- uses: result_sheet_cells
SELECT month_key, outcome, count(*) AS cell_count, count(DISTINCT cell) AS distinct_texts
FROM result_sheet_cells
WHERE is_latest
GROUP BY ALL
