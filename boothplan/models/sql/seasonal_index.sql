-- The seasonal index of every sensor cell.
-- uses: sensor_cells, traffic_flag_stats
SELECT traffic_date, facility_code, facility_name,
    if(date_flag IN ('平日', '通常土日', '三連休', '飛び石祝日') AND rounded > 0, rounded, 1)::DOUBLE AS z_score,
    month(traffic_date) AS month_no,
    1 + date_diff('day', date_trunc('week', date_trunc('month', traffic_date)), traffic_date) // 7
        AS week_number_monthly,
    date_flag
FROM (
    SELECT *, round((1 + (sensor_count - mean_count) / nullif(std_count, 0) / 5)::DECIMAL(18, 12), 1) AS rounded
    FROM sensor_cells LEFT JOIN traffic_flag_stats USING (facility_code, date_flag)
)
