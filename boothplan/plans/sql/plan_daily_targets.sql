-- The daily targets of May 2026.
-- uses: plannable_slots
SELECT * EXCLUDE (plan_month), facility_name || calendar_date AS search_key
FROM plannable_slots
WHERE plan_month = '2026-05'
