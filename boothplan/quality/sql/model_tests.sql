-- The declared tests over the refreshed tables. Staging makes no null and touches no unique column.
-- uses: merge_month_uploads, first_facility_rows, upload_name_mappings, upload_traffic_totals, upload_target_cpa
WITH facility_actuals AS (FROM merge_month_uploads), facility_master AS (FROM first_facility_rows),
    name_mappings AS (FROM upload_name_mappings), traffic_totals AS (FROM upload_traffic_totals),
    target_cpa AS (FROM upload_target_cpa)
SELECT 'staging' AS layer, * FROM (${source_tests})
UNION ALL
SELECT 'intermediate', 'canonical_actuals', name, 'not_null', value, value = 0 FROM (UNPIVOT (
    SELECT count(*) - count(COLUMNS(['source_sheet_name', 'facility_name'])) FROM (${canonical_actuals})
) ON *)
