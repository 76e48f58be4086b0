-- How often each result row occurs in its month's first and latest upload.
-- uses: result_sheet_cells
SELECT month_key,
    CASE WHEN COLUMNS('(office|facility|space|company)_name|floor_label|area_raw|staff_count_raw')
        NOT IN ('#N/A', '#NAME?', '#REF!', '#VALUE!', '#DIV/0!', '#NUM!', '#NULL!')
        THEN COLUMNS('(office|facility|space|company)_name|floor_label|area_raw|staff_count_raw') END,
    start_date, end_date, event_date, actual_value,
    count(*) FILTER (is_first) AS on_left, count(*) FILTER (is_latest) AS on_right
FROM result_sheet_cells
WHERE (is_first OR is_latest) AND outcome IN ('status', 'zero_word', 'number')
GROUP BY ALL
