-- Days, contracts and their rounded mean per period, facility and flag.
-- uses: daily_actuals, decile_mapping
SELECT benchmark_period_key, benchmark_period_name, period_start_date, period_end_date,
    facility_code, facility_name, po_level, regional_office, branch_office, date_flag, decile_rank,
    count(*) AS actual_days, sum(actual)::BIGINT AS total_actual,
    (sign(sum(actual)) * ((2 * abs(sum(actual)) + count(actual)) // (2 * count(actual))))::BIGINT AS avg_actual
FROM daily_actuals
JOIN benchmark_periods ON calendar_date BETWEEN period_start_date AND period_end_date
LEFT JOIN (SELECT * EXCLUDE (facility_name) FROM decile_mapping) USING (facility_code, date_flag)
GROUP BY ALL
