-- The rows that a stored master has more or less often than its uploaded edition.
-- uses: master_row_counts
SELECT table_name, if(on_left > on_right, 'left', 'right') AS side, to_json(cells)::TEXT AS cells,
    abs(on_left - on_right) AS surplus
FROM master_row_counts
WHERE on_left != on_right
