-- The yearly total spread over the days like the sensor counts.
-- uses: traffic_shares
SELECT facility_code, traffic_date, date_flag, sensor_count,
    if(code_sum = 0, 0, sensor_count / code_sum) AS daily_ratio,
    total_sum / total_count * daily_ratio AS foot_traffic
FROM traffic_shares
