-- The events that the offices could hold under the conditions entered for them without errors.
-- uses: plan_conditions, plan_open_days, plannable_slots
SELECT plan_month, regional_office, facility_code, calendar_date, target_value, cpa
FROM plan_open_days
JOIN plan_conditions USING (plan_month, regional_office)
JOIN plannable_slots USING (plan_month, regional_office, facility_code, calendar_date)
WHERE errors = '' AND office_open AND facility_open AND target_value > 0 AND cpa >= 0
