-- Cost, limits and mean target per flag, for every month and facility.
-- uses: plannable_slots, upload_facility_limits
WITH per_flag AS (
    SELECT * EXCLUDE (calendar_date, target_value), sum(target_value) AS total, count(target_value) AS n
    FROM plannable_slots
    GROUP BY ALL
), per_month AS (
    SELECT * EXCLUDE (date_flag, total, n),
        map(list(date_flag), list((sign(total) * ((2 * abs(total) + n) // (2 * n)))::BIGINT)) AS means
    FROM per_flag
    GROUP BY ALL
)
SELECT * EXCLUDE (means),
    means['平日'] AS avg_weekday_target,
    means['通常土日'] AS avg_regular_weekend_target,
    means['三連休'] AS avg_three_day_holiday_target,
    means['飛び石祝日'] AS avg_bridge_holiday_target,
    means['GW'] AS avg_gw_target,
    means['お盆'] AS avg_obon_target,
    means['正月'] AS avg_new_year_target,
    means['年末'] AS avg_year_end_target,
    means['ブラックフライデー'] AS avg_black_friday_target
FROM per_month
LEFT JOIN (SELECT DISTINCT facility_code, monthly_event_limit, operating_days FROM upload_facility_limits)
    USING (facility_code)
