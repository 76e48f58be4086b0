-- The benchmark percentiles of each peer group.
-- uses: peer_group_percentiles
SELECT * EXCLUDE (n, percentiles),
    percentiles[10] AS p10,
    percentiles[20] AS p20,
    percentiles[25] AS p25,
    percentiles[30] AS p30,
    percentiles[40] AS p40,
    percentiles[50] AS p50,
    percentiles[60] AS p60,
    percentiles[70] AS p70,
    percentiles[75] AS p75,
    percentiles[90] AS p90,
    percentiles[100] AS max_performance
FROM peer_group_percentiles
