-- Known results against the seasonal targets of their days.
-- uses: daily_actuals, performance_slots
SELECT benchmark_period_key, s.regional_office, strftime(calendar_date, '%Y-%m') AS result_month,
    count(*) AS result_days, sum(actual)::BIGINT AS actual_total,
    sum(standard_target_seasonal)::BIGINT AS target_total,
    count(*) FILTER (actual >= standard_target_seasonal) AS standard_met,
    count(*) FILTER (actual >= challenge_target_seasonal) AS challenge_met,
    sum(actual) / nullif(sum(standard_target_seasonal), 0) AS attainment
FROM daily_actuals JOIN performance_slots s USING (facility_code, calendar_date)
WHERE actual IS NOT NULL AND standard_target_seasonal IS NOT NULL
GROUP BY ALL
