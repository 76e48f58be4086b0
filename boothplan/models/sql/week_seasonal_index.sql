-- The mean index per week.
-- uses: week_index_totals
SELECT * EXCLUDE (tenths, n), (2 * tenths + n) // (2 * n) / 10 AS avg_z_score
FROM week_index_totals
