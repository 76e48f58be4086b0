-- How often each stored master and its uploaded edition have each row.
-- uses: upload_facility_master, upload_name_mappings, upload_traffic_totals, upload_target_cpa
WITH editions(table_name, is_left, texts) AS (
    SELECT 'facility_master', sheet_id IS NULL, [facility_code::TEXT, facility_name, po_level, regional_office]
    FROM (FROM facility_master UNION ALL BY NAME FROM upload_facility_master)
    UNION ALL
    SELECT 'name_mappings', sheet_id IS NULL, [original_name, mapped_name]
    FROM (FROM name_mappings UNION ALL BY NAME FROM upload_name_mappings)
    UNION ALL
    SELECT 'traffic_totals', sheet_id IS NULL, [facility_code::TEXT, facility_name, foot_traffic_total::TEXT]
    FROM (FROM traffic_totals UNION ALL BY NAME FROM upload_traffic_totals)
    UNION ALL
    SELECT 'target_cpa', sheet_id IS NULL, [facility_name, cpa::TEXT]
    FROM (FROM target_cpa UNION ALL BY NAME FROM upload_target_cpa)
)
SELECT table_name,
    list_transform(texts, lambda cell:
        if(cell IN ('#N/A', '#NAME?', '#REF!', '#VALUE!', '#DIV/0!', '#NUM!', '#NULL!'), NULL, cell)) AS cells,
    count(*) FILTER (is_left) AS on_left, count(*) FILTER (NOT is_left) AS on_right
FROM editions
GROUP BY ALL
