-- Whether office and facility are open on each date of the months with conditions.
-- uses: plan_conditions, upload_facility_limits
WITH patterns AS (
    SELECT operating_days, regexp_replace(operating_days, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS pattern
    FROM (SELECT operating_days FROM plan_conditions UNION SELECT operating_days FROM upload_facility_limits)
), parts AS (
    SELECT operating_days, part, instr('月火水木金土日', part[1]) AS first_day, instr('月火水木金土日', part[-1]) AS last_day
    FROM patterns, unnest(regexp_extract_all(pattern, '.～.|.')) AS parts(part)
    WHERE regexp_full_match(pattern, '([月火水木金土日](～[月火水木金土日])?|祝)+')
), closed AS (
    SELECT operating_days, calendar_date FROM patterns, date_master WHERE pattern = '平日のみ' AND is_offday
    UNION ALL
    SELECT operating_days, calendar_date FROM parts, date_master GROUP BY ALL
    HAVING NOT bool_or(
        if(part = '祝', is_holiday, (isodow(calendar_date) - first_day + 7) % 7 <= (last_day - first_day + 7) % 7))
)
SELECT plan_month, regional_office, facility_code, calendar_date,
    NOT EXISTS (FROM closed WHERE operating_days = c.operating_days AND calendar_date = d.calendar_date) AS office_open,
    NOT EXISTS (
        FROM closed JOIN upload_facility_limits USING (operating_days)
        WHERE facility_code = f.facility_code AND calendar_date = d.calendar_date
    ) AS facility_open,
    (
        SELECT min(try_cast(monthly_event_limit AS BIGINT)) FROM upload_facility_limits
        WHERE facility_code = f.facility_code AND regexp_full_match(monthly_event_limit, '[0-9]{1,9}')
    ) AS monthly_limit
FROM facility_master f
JOIN plan_conditions c USING (regional_office)
JOIN date_master d ON plan_month = strftime(calendar_date, '%Y-%m')
