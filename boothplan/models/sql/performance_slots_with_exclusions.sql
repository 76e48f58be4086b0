-- The older layout of the slots.
-- uses: performance_slots, facility_exclusions
SELECT benchmark_period_key, benchmark_period_name, period_start_date, period_end_date,
    facility_code, facility_name, po_level, regional_office, branch_office,
    calendar_date, month_no, week_number_monthly, date_flag, cpa, has_target_cpa, is_excluded,
    standard_target, challenge_target, p50, standard_target_seasonal, challenge_target_seasonal,
    round(p50 * z_score::DECIMAL(9, 1))::BIGINT AS p50_seasonal
FROM performance_slots
JOIN (SELECT facility_code, is_excluded FROM facility_exclusions) USING (facility_code)
