-- The slots of the greatest period key, for facilities with an office and a cost.
-- uses: performance_slots
SELECT strftime(calendar_date, '%Y-%m') AS plan_month,
    facility_code, facility_name, po_level, regional_office, branch_office, calendar_date, date_flag,
    trunc(cpa)::BIGINT AS cpa, standard_target_seasonal AS target_value
FROM performance_slots
WHERE benchmark_period_key = (SELECT max(benchmark_period_key) FROM benchmark_periods)
    AND has_target_cpa AND regional_office IS NOT NULL
