-- Multiset matches between each month's first and latest upload.
-- uses: upload_row_counts, result_sheet_rows
SELECT month_key,
    coalesce(sum(on_left), 0)::BIGINT AS left_rows, coalesce(sum(on_right), 0)::BIGINT AS right_rows,
    coalesce(sum(least(on_left, on_right)), 0)::BIGINT AS matched,
    left_rows - matched AS left_only, right_rows - matched AS right_only, left_only + right_only = 0 AS is_equal
FROM (SELECT DISTINCT month_key FROM result_sheet_rows WHERE is_latest)
LEFT JOIN upload_row_counts USING (month_key)
GROUP BY month_key
