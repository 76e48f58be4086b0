-- The distinct results per facility and day.
-- uses: canonical_actuals, staged_facilities
SELECT DISTINCT f.*, calendar_date, year_month, week_number_monthly, week_number_yearly, weekday_name,
    weekday_holiday_with_holiday, date_type, date_flag, actual_value AS actual
FROM canonical_actuals
JOIN staged_facilities f USING (facility_name)
LEFT JOIN date_master ON calendar_date = event_date
