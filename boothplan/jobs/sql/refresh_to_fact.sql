-- Totals of the fact as built from the merged results and the uploaded masters.
-- uses: merge_month_uploads, first_facility_rows, upload_name_mappings, upload_traffic_totals, upload_target_cpa
SELECT benchmark_period_key, facility_code, date_flag, facility_name, regional_office, cpa, decile_rank,
    count(*) AS slot_rows, sum(standard_target_seasonal)::BIGINT AS standard_total,
    sum(challenge_target_seasonal)::BIGINT AS challenge_total
FROM (
    WITH facility_actuals AS (FROM merge_month_uploads), facility_master AS (FROM first_facility_rows),
        name_mappings AS (FROM upload_name_mappings), traffic_totals AS (FROM upload_traffic_totals),
        target_cpa AS (FROM upload_target_cpa)
    FROM (${performance_slots})
)
GROUP BY ALL
