-- Each facility average beside its peers' percentiles.
-- uses: facility_period_average, peer_group_percentiles
SELECT a.benchmark_period_key, facility_code, a.date_flag, a.decile_rank, avg_actual, n AS peer_count,
    percentiles[25] AS peer_p25, percentiles[50] AS peer_p50, percentiles[75] AS peer_p75,
    percentiles[90] AS peer_p90, percentiles[100] AS peer_p100
FROM facility_period_average a
JOIN peer_group_percentiles g ON g.benchmark_period_key = a.benchmark_period_key AND g.date_flag = a.date_flag
    AND g.decile_rank IS NOT DISTINCT FROM a.decile_rank
