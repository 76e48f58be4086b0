-- The mean of the rounded week indices.
-- uses: week_seasonal_index
SELECT facility_code, facility_name, month_no, date_flag,
    (2 * sum((avg_z_score * 10)::BIGINT) + count(*)) // (2 * count(*)) / 10 AS avg_z_score
FROM week_seasonal_index
GROUP BY ALL
