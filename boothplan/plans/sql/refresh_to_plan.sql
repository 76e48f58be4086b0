-- Every entered office and month, with the sizes and totals of its planning tables after a refresh.
-- uses: plan_conditions, merge_month_uploads, first_facility_rows
-- uses: upload_name_mappings, upload_traffic_totals, upload_target_cpa, upload_facility_limits
WITH facility_months AS (
    SELECT plan_month, regional_office, facility_code, cpa, count(*) AS days, sum(target_value) AS total
    FROM (
        WITH facility_actuals AS (FROM merge_month_uploads), facility_master AS (FROM first_facility_rows),
            name_mappings AS (FROM upload_name_mappings), traffic_totals AS (FROM upload_traffic_totals),
            target_cpa AS (FROM upload_target_cpa)
        FROM (${plannable_slots})
    )
    GROUP BY ALL
), costs AS (
    SELECT plan_month, regional_office, count(*) AS profiles, round_even(sum(cpa) / count(*), 0)::BIGINT AS mean_cpa
    FROM facility_months
    LEFT JOIN (SELECT DISTINCT facility_code, monthly_event_limit, operating_days FROM upload_facility_limits)
        USING (facility_code)
    GROUP BY ALL
), totals AS (
    SELECT plan_month, regional_office, sum(days)::BIGINT AS days, sum(total)::BIGINT AS target_total
    FROM facility_months
    GROUP BY ALL
), months AS (
    SELECT DISTINCT printf('%04d-%02d', year_no, month_no) AS plan_month, make_date(year_no, month_no, 1) AS first_day
    FROM date_master
)
SELECT plan_month, regional_office,
    if(days > 0, strftime(first_day, '%Y/%-m/%-d~') || strftime(last_day(first_day), '%Y/%-m/%-d'), NULL)
        AS proposal_period,
    daily_event_limit, operating_days, target_pi, condition_cost, target_cpa, errors,
    coalesce(profiles, 0) AS facility_rows, mean_cpa, coalesce(days, 0) AS target_rows, target_total,
    proposal_period IS NOT NULL AS is_exported
FROM plan_conditions
LEFT JOIN costs USING (plan_month, regional_office)
LEFT JOIN totals USING (plan_month, regional_office)
LEFT JOIN months USING (plan_month)
