-- A digest and the control figure of every row of the models that depend on the results.
-- uses: canonical_actuals, daily_actuals, facility_period_average, decile_benchmark, planning_snapshot
-- uses: performance_slots
SELECT 'canonical_actuals' AS model, md5_number(r::VARCHAR) AS content, actual_value AS control
FROM canonical_actuals r
UNION ALL SELECT 'daily_actuals', md5_number(r::VARCHAR), actual FROM daily_actuals r
UNION ALL SELECT 'facility_period_average', md5_number(r::VARCHAR), avg_actual FROM facility_period_average r
UNION ALL SELECT 'decile_benchmark', md5_number(r::VARCHAR), p50 FROM decile_benchmark r
UNION ALL SELECT 'planning_snapshot', md5_number(r::VARCHAR), standard_target FROM planning_snapshot r
UNION ALL SELECT 'performance_slots', md5_number(r::VARCHAR), standard_target_seasonal FROM performance_slots r
