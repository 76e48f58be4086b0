-- Multiset matches between the stored results and the merged ones, by the folder of their month.
-- uses: merge_month_uploads
SELECT folder, sum(on_left)::BIGINT AS left_rows, sum(on_right)::BIGINT AS right_rows,
    sum(least(on_left, on_right))::BIGINT AS matched,
    left_rows - matched AS left_only, right_rows - matched AS right_only, left_only + right_only = 0 AS is_equal
FROM (
    SELECT 'month_key=' || if(regexp_full_match(source_sheet_name, '[0-9]{6}'), source_sheet_name, 'other') AS folder,
        CASE WHEN COLUMNS('_name$|_label$|_raw$')
            NOT IN ('#N/A', '#NAME?', '#REF!', '#VALUE!', '#DIV/0!', '#NUM!', '#NULL!')
            THEN COLUMNS('_name$|_label$|_raw$') END,
        start_date, end_date, event_date, actual_value,
        count_if(is_left) AS on_left, count_if(NOT is_left) AS on_right
    FROM (SELECT *, true AS is_left FROM facility_actuals UNION ALL SELECT *, false FROM merge_month_uploads)
    GROUP BY ALL
)
GROUP BY folder
