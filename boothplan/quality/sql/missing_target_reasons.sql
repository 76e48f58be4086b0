-- Slots per period, office and reason for having no target.
-- uses: performance_slots
SELECT benchmark_period_key, regional_office,
    CASE
        WHEN standard_target_seasonal IS NOT NULL THEN 'ok'
        WHEN decile_rank IS NULL THEN 'no_decile'
        WHEN standard_target IS NULL THEN 'no_benchmark'
        ELSE 'no_index'
    END AS status,
    count(*) AS slot_rows, count(DISTINCT facility_code) AS facility_count,
    count(*) FILTER (NOT has_target_cpa) AS slots_without_cpa
FROM performance_slots
GROUP BY ALL
