-- Rows and names per table, for a refresh with the masters and one without.
-- uses: combine_monthly_actuals, upload_facility_master, upload_name_mappings, upload_traffic_totals,
-- uses: upload_target_cpa, upload_facility_limits
WITH results AS (
    SELECT coalesce(
        (SELECT min(mapped_name) FROM upload_name_mappings WHERE original_name = trim(facility_name, ' ')),
        trim(facility_name, ' ')
    ) AS facility_name
    FROM combine_monthly_actuals
)
SELECT false AS update_masters, 'results' AS table_name, count(*) AS row_count,
    count(DISTINCT facility_name) AS name_count
FROM results
UNION ALL SELECT true, 'results', count(*), count(DISTINCT facility_name) FROM results
UNION ALL SELECT true, 'facility_master', count(*), count(DISTINCT facility_name) FROM upload_facility_master
UNION ALL SELECT true, 'name_mappings', count(*), count(DISTINCT original_name) FROM upload_name_mappings
UNION ALL SELECT true, 'traffic_totals', count(*), count(DISTINCT facility_name) FROM upload_traffic_totals
UNION ALL SELECT true, 'target_cpa', count(*), count(DISTINCT facility_name) FROM upload_target_cpa
UNION ALL SELECT true, 'facility_limits', count(*), count(DISTINCT facility_name) FROM upload_facility_limits
