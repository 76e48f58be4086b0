-- The chosen events, summed per event, facility, date and office.
-- uses: performance_slots, canonical_actuals, staged_facilities
WITH crews AS (
    SELECT facility_name, ceil(median(try_cast(digits AS BIGINT)))::BIGINT AS staff
    FROM (SELECT facility_name, regexp_extract(staff_count_raw, '[0-9]+') AS digits FROM canonical_actuals)
    WHERE length(digits) BETWEEN 1 AND 9
    GROUP BY ALL
), slots AS (
    SELECT facility_code, calendar_date, standard_target_seasonal AS target, target * trunc(cpa)::BIGINT AS cost
    FROM performance_slots
    WHERE benchmark_period_key = (SELECT max(benchmark_period_key) FROM benchmark_periods)
)
SELECT summary_level, strftime(e.calendar_date, '%Y-%m') AS plan_month, regional_office,
    if(summary_level IN ('event', 'facility'), e.facility_code, NULL) AS facility_code,
    if(summary_level IN ('event', 'date'), e.calendar_date, NULL) AS calendar_date,
    count(*) AS events, count(*) - count(target) AS events_without_target,
    count(*) - count(cost) AS events_without_cost, count(*) - count(staff) AS events_without_staff,
    sum(target)::BIGINT AS expected_results, sum(cost)::BIGINT AS expected_cost,
    round_even(sum(cost) / nullif(sum(target) FILTER (cost IS NOT NULL), 0), 0)::BIGINT AS expected_cpa,
    sum(staff)::BIGINT AS staff_days
FROM (SELECT DISTINCT facility_code, calendar_date FROM chosen_schedule) e
LEFT JOIN staged_facilities USING (facility_code)
LEFT JOIN crews USING (facility_name)
LEFT JOIN slots USING (facility_code, calendar_date)
CROSS JOIN (VALUES ('event'), ('facility'), ('date'), ('office')) levels(summary_level)
GROUP BY 1, 2, 3, 4, 5
