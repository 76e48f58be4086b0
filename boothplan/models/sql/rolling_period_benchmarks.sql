-- The main benchmarks, with the rolling periods in place of the stored ones.
-- uses: rolling_periods
SELECT benchmark_period_key, period_month_count, date_flag, decile_rank, n AS facility_count,
    percentiles[50] AS p50, percentiles[75] AS p75, percentiles[90] AS p90, percentiles[100] AS max_performance
FROM (WITH benchmark_periods AS (FROM rolling_periods) FROM (${peer_group_percentiles}))
JOIN rolling_periods USING (benchmark_period_key)
