-- Rows per staged facility name.
SELECT model, facility_name, count(*) AS row_count
FROM (
    SELECT 'facility_actuals' AS model, trim(facility_name, ' ') AS facility_name FROM facility_actuals
    UNION ALL SELECT 'facility_master', trim(facility_name, ' ') FROM facility_master
    UNION ALL SELECT 'excluded_facilities', trim(facility_name, ' ') FROM excluded_facilities
    UNION ALL SELECT 'target_cpa', replace(trim(facility_name, ' '), '・', '･') FROM target_cpa
    UNION ALL SELECT 'name_mappings', original_name FROM name_mappings
)
GROUP BY ALL
