-- Mean and sample deviation of the sensor counts per code and flag.
-- uses: sensor_cells
SELECT facility_code, date_flag, count(*) AS cell_count, sum(sensor_count) / count(*) AS mean_count,
    sqrt(
        (count(*) * sum(sensor_count::HUGEINT * sensor_count) - sum(sensor_count) * sum(sensor_count))
        / nullif(count(*) * (count(*) - 1), 0)
    ) AS std_count
FROM sensor_cells
WHERE date_flag IS NOT NULL
GROUP BY ALL
