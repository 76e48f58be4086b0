-- The seasonally adjusted targets of every facility, date and period.
-- uses: planning_snapshot, seasonal_index_lookup, cpa_by_facility
SELECT concat_ws('_', own.benchmark_period_name, own.facility_name, own.date_flag, month_no, week_number_monthly)
        AS normal_period_search_key,
    concat_ws('_', own.benchmark_period_name, own.facility_name, own.date_flag) AS special_period_search_key,
    own.benchmark_period_key, own.benchmark_period_name, own.period_start_date, own.period_end_date,
    own.facility_code, own.facility_name, own.po_level, own.regional_office, own.branch_office,
    own.decile_rank, own.avg_actual,
    basis.p25, basis.p50, basis.p60, basis.p70, basis.p75, basis.p90, basis.max_performance,
    calendar_date, month_no, week_number_monthly, own.date_flag, cpa, cpa IS NOT NULL AS has_target_cpa,
    basis.standard_target, basis.challenge_target, z_score,
    round(basis.standard_target * z_score::DECIMAL(9, 1))::BIGINT AS standard_target_seasonal,
    round(basis.challenge_target * z_score::DECIMAL(9, 1))::BIGINT AS challenge_target_seasonal
FROM planning_snapshot own
JOIN seasonal_index_lookup USING (facility_code, date_flag)
JOIN date_master USING (calendar_date)
LEFT JOIN cpa_by_facility USING (facility_name)
LEFT JOIN planning_snapshot basis ON basis.facility_code = own.facility_code AND basis.date_flag = own.date_flag
    AND basis.benchmark_period_key
        = if(own.date_flag IN ('GW', 'お盆'), '2025_04_2026_03', own.benchmark_period_key)
