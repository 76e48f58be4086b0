-- Both targets for every facility, period and flag.
-- uses: staged_facilities, decile_mapping, decile_benchmark, facility_period_average
WITH figures AS (
    SELECT g.*, decile_rank, avg_actual, p10, p20, p25, p30, p40, p50, p60, p70, p75, p90, max_performance,
        coalesce(
            list_filter([p50, p60, p70, p75, p90], lambda rung: rung > avg_actual OR avg_actual IS NULL)[1],
            max_performance
        ) AS next_rung
    FROM (
        SELECT p.* EXCLUDE (period_month_count), f.*, date_flag
        FROM benchmark_periods p, staged_facilities f, (SELECT DISTINCT date_flag FROM date_master)
    ) g
    LEFT JOIN decile_mapping USING (facility_code, date_flag)
    LEFT JOIN decile_benchmark USING (benchmark_period_key, date_flag, decile_rank)
    LEFT JOIN facility_period_average USING (benchmark_period_key, facility_code, date_flag, decile_rank)
)
SELECT *, coalesce(list_filter([p60, p70, p75, p90], lambda rung: rung > standard_target)[1], max_performance)
    AS challenge_target
FROM (SELECT * EXCLUDE (next_rung), if(next_rung < 1, 1, next_rung) AS standard_target FROM figures)
