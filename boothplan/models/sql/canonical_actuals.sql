-- The distinct result rows, once per mapping of their name.
SELECT a.* REPLACE (coalesce(mapped_name, facility_name) AS facility_name)
FROM (SELECT DISTINCT * REPLACE (trim(facility_name, ' ') AS facility_name) FROM facility_actuals) a
LEFT JOIN name_mappings ON original_name = facility_name
