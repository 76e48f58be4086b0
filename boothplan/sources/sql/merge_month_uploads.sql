-- The stored results, with every uploaded month replaced.
-- uses: combine_monthly_actuals, result_sheet_rows
SELECT * FROM facility_actuals
WHERE source_sheet_name NOT IN (SELECT month_key FROM result_sheet_rows WHERE is_latest)
UNION ALL
SELECT * FROM combine_monthly_actuals
