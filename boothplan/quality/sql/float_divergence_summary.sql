-- Six measures of the pairs of averages, each described by five figures.
-- uses: sensor_mean_pairs
WITH measured AS (
    SELECT unnest(range(1, 7)) AS place, unnest([a, b, a - b] || if(
        a = b, [], [abs(a - b), abs(a - b) / greatest(abs(a), abs(b)), ulp_distance::DOUBLE]
    )) AS value
    FROM (SELECT annual_avg AS a, recomputed_avg AS b, ulp_distance FROM sensor_mean_pairs)
)
SELECT measure, count(value) AS pair_count, favg(value) AS mean_value, min(value) AS min_value,
    max(value) AS max_value, median(value) AS median_value
FROM (VALUES (1, 'left'), (2, 'right'), (3, 'signed_diff'), (4, 'abs_diff'), (5, 'rel_diff'), (6, 'ulp_distance'))
    measures(place, measure)
LEFT JOIN measured USING (place)
GROUP BY measure
