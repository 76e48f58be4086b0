-- The three pairs that lie farthest apart.
-- uses: sensor_mean_pairs
SELECT row_number() OVER (
    ORDER BY ulp_distance DESC, facility_code NULLS LAST, facility_name, annual_avg, recomputed_avg
)::INT AS place, *
FROM sensor_mean_pairs
WHERE ulp_distance > 0
QUALIFY place <= 3
