-- Facility days with more than one distinct result.
-- uses: daily_actuals
SELECT facility_code, calendar_date, count(*) AS value_count, min(actual) AS min_actual,
    max(actual) AS max_actual, count(actual) < count(*) AS has_null
FROM daily_actuals
WHERE calendar_date IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
