-- The targets that differ once the merged results take the place of the stored ones.
-- uses: planning_snapshot, merge_month_uploads
SELECT benchmark_period_key, facility_code, date_flag,
    o.avg_actual AS old_avg_actual, o.standard_target AS old_standard_target,
    o.challenge_target AS old_challenge_target,
    n.avg_actual AS new_avg_actual, n.standard_target AS new_standard_target,
    n.challenge_target AS new_challenge_target
FROM planning_snapshot o
JOIN (WITH facility_actuals AS (FROM merge_month_uploads) FROM (${planning_snapshot})) n
    USING (benchmark_period_key, facility_code, date_flag)
WHERE o.standard_target IS DISTINCT FROM n.standard_target
    OR o.challenge_target IS DISTINCT FROM n.challenge_target
