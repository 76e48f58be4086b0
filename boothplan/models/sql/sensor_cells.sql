-- Every non-null sensor cell with its date and flag.
SELECT facility_code, facility_name, traffic_date, date_flag, sensor_count
FROM (
    SELECT *, strptime(day_column, 'd_%Y_%m_%d')::DATE AS traffic_date
    FROM (UNPIVOT traffic_daily ON COLUMNS('^d_[0-9_]+$') INTO NAME day_column VALUE sensor_count)
)
LEFT JOIN date_master ON calendar_date = traffic_date
