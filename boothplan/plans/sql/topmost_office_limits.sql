-- Each office's first row of limits.
SELECT regional_office, daily_event_limit, operating_days
FROM office_limits
QUALIFY sheet_row = min(sheet_row) OVER (PARTITION BY regional_office)
