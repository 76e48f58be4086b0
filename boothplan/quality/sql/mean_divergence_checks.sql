-- Exact means against six-decimal ones at four stages. Exact values are counted in units of 10^-18, rounded
-- ones in millionths.
-- uses: seasonal_index, daily_actuals
WITH sums AS (
    SELECT 'week_mean' AS check_name, facility_code, month_no, date_flag,
        sum((z_score * 10)::BIGINT) * 100000 AS total, count(*) AS n
    FROM seasonal_index
    GROUP BY facility_code, month_no, week_number_monthly, date_flag
    UNION ALL
    SELECT 'actual_mean', facility_code, NULL, date_flag, sum(actual) * 1000000, count(*)
    FROM daily_actuals JOIN benchmark_periods ON calendar_date BETWEEN period_start_date AND period_end_date
    WHERE actual IS NOT NULL
    GROUP BY benchmark_period_key, facility_code, date_flag
), means AS (
    SELECT *, total * 1000000000000 // n AS exact, (sign(total) * ((2 * abs(total) + n) // (2 * n))) AS rounded
    FROM sums
), distances AS (
    SELECT check_name, abs(exact - rounded * 1000000000000) AS distance FROM means
    UNION ALL
    SELECT 'month_mean',
        abs(sum(exact) // count(*) - (2 * sum(rounded) + count(*)) // (2 * count(*)) * 1000000000000)
    FROM means
    WHERE check_name = 'week_mean'
    GROUP BY facility_code, month_no, date_flag
    UNION ALL
    SELECT 'daily_index', 0 FROM seasonal_index
)
SELECT check_name, count(distance) AS compared_rows, count(*) FILTER (distance > 1000000000) AS differing_rows,
    coalesce(max(distance) FILTER (distance > 1000000000), 0) / 1e18 AS max_abs_diff
FROM unnest(['daily_index', 'week_mean', 'month_mean', 'actual_mean']) checks(check_name)
LEFT JOIN distances USING (check_name)
GROUP BY check_name
