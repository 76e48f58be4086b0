-- Each office's conditions for May 2026.
-- uses: plan_facility_profile, plan_daily_targets, topmost_office_limits
SELECT regional_office, '2026/5/1~2026/5/31' AS proposal_period, daily_event_limit, operating_days,
    facility_rows, mean_cpa, target_pi, 90000000::BIGINT AS condition_cost,
    round_even(90000000 / nullif(target_pi, 0), 0)::BIGINT AS target_cpa
FROM (
    SELECT regional_office, count(*) AS facility_rows, round_even(sum(cpa) / count(*), 0)::BIGINT AS mean_cpa
    FROM plan_facility_profile
    WHERE plan_month = '2026-05'
    GROUP BY ALL
)
JOIN (SELECT regional_office, sum(target_value)::BIGINT AS target_pi FROM plan_daily_targets GROUP BY ALL)
    USING (regional_office)
LEFT JOIN topmost_office_limits USING (regional_office)
