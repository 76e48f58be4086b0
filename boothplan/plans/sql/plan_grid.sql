-- The daily targets of May 2026 with one column per day.
-- uses: plan_daily_targets
PIVOT (SELECT *, strftime(calendar_date, 'd_%Y_%m_%d') AS day_column FROM plan_daily_targets)
ON day_column IN (
    'd_2026_05_01', 'd_2026_05_02', 'd_2026_05_03', 'd_2026_05_04', 'd_2026_05_05', 'd_2026_05_06',
    'd_2026_05_07', 'd_2026_05_08', 'd_2026_05_09', 'd_2026_05_10', 'd_2026_05_11', 'd_2026_05_12',
    'd_2026_05_13', 'd_2026_05_14', 'd_2026_05_15', 'd_2026_05_16', 'd_2026_05_17', 'd_2026_05_18',
    'd_2026_05_19', 'd_2026_05_20', 'd_2026_05_21', 'd_2026_05_22', 'd_2026_05_23', 'd_2026_05_24',
    'd_2026_05_25', 'd_2026_05_26', 'd_2026_05_27', 'd_2026_05_28', 'd_2026_05_29', 'd_2026_05_30',
    'd_2026_05_31'
)
USING max(target_value)
GROUP BY facility_code, facility_name, po_level, regional_office, branch_office, cpa
