-- Pairs at each of the eight smallest distances.
-- uses: sensor_mean_pairs
SELECT ulp_distance, count(*) AS pair_count
FROM sensor_mean_pairs
WHERE ulp_distance > 0
GROUP BY ALL
ORDER BY ulp_distance
LIMIT 8
