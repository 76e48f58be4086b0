-- Result names none of whose candidates is in the master.
-- uses: staged_facilities
SELECT facility_name, count(mapped_name) > 0 AS has_mapping, row_count, lost_total, first_date, last_date
FROM (
    SELECT trim(facility_name, ' ') AS facility_name, count(*) AS row_count,
        sum(actual_value)::BIGINT AS lost_total, min(event_date) AS first_date, max(event_date) AS last_date
    FROM facility_actuals
    GROUP BY ALL
)
LEFT JOIN name_mappings ON original_name = facility_name
GROUP BY ALL
HAVING NOT bool_or(coalesce(mapped_name, facility_name) IN (SELECT facility_name FROM staged_facilities))
