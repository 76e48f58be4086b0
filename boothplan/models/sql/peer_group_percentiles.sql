-- Per peer group, the list of its rounded percentiles from 1 to 100.
-- uses: facility_period_average
SELECT * EXCLUDE (sorted), list_transform(range(1, 101), lambda p: round(
    sorted[(n - 1) * p // 100 + 1] * 0.01 * (100 - (n - 1) * p % 100)
    + coalesce(sorted[(n - 1) * p // 100 + 2], 0) * 0.01 * ((n - 1) * p % 100)
)::BIGINT) AS percentiles
FROM (
    SELECT benchmark_period_key, benchmark_period_name, period_start_date, period_end_date, date_flag,
        decile_rank, list(avg_actual ORDER BY avg_actual NULLS LAST) AS sorted, count(avg_actual) AS n
    FROM facility_period_average
    GROUP BY ALL
)
