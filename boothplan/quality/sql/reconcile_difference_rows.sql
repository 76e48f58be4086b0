-- The rows that one upload of a month has more often than the other.
-- uses: upload_row_counts
SELECT month_key, if(on_left > on_right, 'left', 'right') AS side, * EXCLUDE (month_key, on_left, on_right),
    abs(on_left - on_right) AS surplus
FROM upload_row_counts
WHERE on_left <> on_right
