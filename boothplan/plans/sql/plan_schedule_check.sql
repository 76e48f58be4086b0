-- Every breach of the chosen schedule.
-- uses: plan_outcome_summary, plan_open_days, plan_conditions
WITH events AS (
    SELECT s.*, office_open, facility_open
    FROM plan_outcome_summary s LEFT JOIN plan_open_days USING (facility_code, calendar_date)
    WHERE summary_level = 'event'
), offices AS (
    FROM plan_conditions
    LEFT JOIN (FROM plan_outcome_summary WHERE summary_level = 'office') USING (plan_month, regional_office)
)
SELECT rule_name, plan_month, regional_office, facility_code, calendar_date, found, bound
FROM (
    SELECT 'unplanned' AS rule_name, * FROM events WHERE office_open IS NULL
    UNION ALL BY NAME
    SELECT 'office_closed' AS rule_name, * FROM events WHERE NOT office_open
    UNION ALL BY NAME
    SELECT 'facility_closed' AS rule_name, * FROM events WHERE NOT facility_open
    UNION ALL BY NAME
    SELECT 'no_cost' AS rule_name, * FROM events WHERE expected_cost IS NULL
    UNION ALL BY NAME
    SELECT DISTINCT 'monthly_limit' AS rule_name, s.*, events AS found, monthly_limit AS bound
    FROM plan_outcome_summary s JOIN plan_open_days USING (facility_code, plan_month)
    WHERE summary_level = 'facility' AND found > bound
    UNION ALL BY NAME
    SELECT 'daily_limit' AS rule_name, *, events AS found, daily_event_limit AS bound
    FROM plan_outcome_summary JOIN plan_conditions USING (plan_month, regional_office)
    WHERE summary_level = 'date' AND found > bound
    UNION ALL BY NAME
    SELECT 'budget' AS rule_name, *, coalesce(expected_cost, 0) AS found, condition_cost AS bound
    FROM offices WHERE found > bound
    UNION ALL BY NAME
    SELECT 'goal' AS rule_name, *, coalesce(expected_results, 0) AS found, target_pi AS bound
    FROM offices WHERE found < bound
)
