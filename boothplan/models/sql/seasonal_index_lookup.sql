-- For each facility and date, the most specific index on offer.
-- uses: week_seasonal_index, month_seasonal_index
WITH offers AS (
    SELECT facility_code, calendar_date, avg_z_score, 1 AS step
    FROM week_seasonal_index JOIN date_master USING (month_no, week_number_monthly, date_flag)
    UNION ALL
    SELECT facility_code, calendar_date, avg_z_score, 1 + list_position([d.date_flag, '三連休', '通常土日'], m.date_flag)
    FROM month_seasonal_index m JOIN date_master d USING (month_no)
), best AS (
    SELECT facility_code, calendar_date, arg_min(avg_z_score, step) AS z_score, min(step) AS step
    FROM offers
    GROUP BY ALL
)
SELECT facility_code, calendar_date, date_flag, z_score,
    coalesce(['week', 'month', 'three_day_holiday', 'regular_weekend'][step], 'none') AS index_source
FROM (SELECT facility_code, calendar_date, date_flag FROM facility_master, date_master)
LEFT JOIN best USING (facility_code, calendar_date)
