-- The last entry of each office and month, with its figures read and its errors named.
-- uses: topmost_office_limits
WITH entries AS (
    SELECT *,
        [regexp_replace(replace(text, ',', ''), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
            FOR text IN [daily_limit_text, target_pi_text, condition_cost_text]] AS texts,
        [if(regexp_full_match(text, '[+-]?[0-9０-９]{1,18}'), translate(text, '０１２３４５６７８９', '0123456789'), NULL)::BIGINT
            FOR text IN texts] AS numbers
    FROM office_conditions
    WHERE plan_month IS NOT NULL AND regional_office IS NOT NULL
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY plan_month, regional_office)
), figures AS (
    SELECT plan_month, regional_office, entry_id, texts,
        if(daily_limit_text IS NULL, daily_event_limit, numbers[1]) AS daily_event_limit,
        coalesce(operating_days_text, operating_days) AS operating_days,
        numbers[2] AS target_pi, numbers[3] AS condition_cost
    FROM entries LEFT JOIN topmost_office_limits USING (regional_office)
)
SELECT * EXCLUDE (texts), round_even(condition_cost / nullif(target_pi, 0), 0)::BIGINT AS target_cpa,
    concat_ws(',',
        if(daily_event_limit IS NULL, 'limit', NULL),
        if(target_pi IS NULL AND texts[2] <> '', 'goal', NULL),
        if(condition_cost IS NULL AND texts[3] <> '', 'cost', NULL),
        if(target_pi = 0, 'zero_goal', NULL)) AS errors
FROM figures
