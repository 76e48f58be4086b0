-- The targets once all result rows have arrived.
-- uses: planning_snapshot
SELECT benchmark_period_key, facility_code, date_flag, decile_rank, avg_actual, p50, standard_target,
    challenge_target
FROM planning_snapshot
