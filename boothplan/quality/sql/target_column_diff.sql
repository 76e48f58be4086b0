-- Column by column, how the slots of the smallest and the greatest period key differ.
-- uses: performance_slots_with_exclusions
WITH figures AS (
    SELECT benchmark_period_key AS period, facility_code, calendar_date,
        [standard_target, challenge_target, p50, standard_target_seasonal, challenge_target_seasonal, p50_seasonal]
            AS cells
    FROM performance_slots_with_exclusions
), pairs AS (
    SELECT generate_subscripts(l.cells, 1) AS place, unnest(l.cells) AS a, unnest(r.cells) AS b
    FROM figures l JOIN figures r USING (facility_code, calendar_date)
    WHERE l.period = (SELECT min(period) FROM figures) AND r.period = (SELECT max(period) FROM figures)
)
SELECT column_name, count(pairs.place) AS compared_rows, count(*) FILTER (a IS DISTINCT FROM b) AS differing_rows,
    count(*) FILTER ((a IS NULL) <> (b IS NULL)) AS one_sided_nulls,
    differing_rows / nullif(compared_rows, 0) AS diff_rate, coalesce(max(abs(a - b)), 0) AS max_abs_diff,
    coalesce(avg(abs(a - b)) FILTER (a <> b), 0) AS mean_abs_diff
FROM (VALUES
    (1, 'standard_target'), (2, 'challenge_target'), (3, 'p50'),
    (4, 'standard_target_seasonal'), (5, 'challenge_target_seasonal'), (6, 'p50_seasonal')
) compared(place, column_name)
LEFT JOIN pairs ON pairs.place = compared.place
GROUP BY column_name
