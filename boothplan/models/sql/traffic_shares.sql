-- The sensor cells of the codes that have a yearly total, beside that total and the code's sum.
-- uses: sensor_cells
SELECT *, sum(sensor_count) OVER (PARTITION BY facility_code) AS code_sum
FROM sensor_cells
JOIN (
    SELECT facility_code, sum(foot_traffic_total) AS total_sum, count(foot_traffic_total) AS total_count
    FROM traffic_totals
    GROUP BY ALL
) USING (facility_code)
WHERE total_count > 0
