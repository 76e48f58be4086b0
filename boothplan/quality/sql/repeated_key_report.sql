-- Keys that stand on several rows of a lookup table.
SELECT table_name, key_text, count(*) AS row_count, count(DISTINCT [value]) AS distinct_values
FROM (
    SELECT 'name_mappings' AS table_name, original_name AS key_text, mapped_name AS value FROM name_mappings
    UNION ALL SELECT 'facility_master', trim(facility_name, ' '), facility_code::TEXT FROM facility_master
    UNION ALL SELECT 'excluded_facilities', trim(facility_name, ' '), facility_name FROM excluded_facilities
    UNION ALL SELECT 'traffic_daily', facility_code::TEXT, facility_name FROM traffic_daily
    UNION ALL SELECT 'traffic_totals', facility_code::TEXT, foot_traffic_total::TEXT FROM traffic_totals
    UNION ALL SELECT 'office_limits', regional_office, daily_event_limit::TEXT FROM office_limits
)
WHERE key_text IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
