-- Every run of 3, 6 or 12 months of the calendar.
WITH months AS (SELECT DISTINCT date_trunc('month', calendar_date)::DATE AS first_day FROM date_master)
SELECT strftime(period_start_date, '%Y_%m_') || strftime(period_end_date, '%Y_%m') AS benchmark_period_key,
    '' AS benchmark_period_name, *
FROM (
    SELECT first_day AS period_start_date, last_day(first_day + to_months(span - 1)) AS period_end_date,
        span AS period_month_count
    FROM months, unnest([3, 6, 12]) spans(span)
)
WHERE period_month_count
    = (SELECT count(*) FROM months WHERE first_day BETWEEN period_start_date AND period_end_date)
