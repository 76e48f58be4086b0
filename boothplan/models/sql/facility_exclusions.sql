-- Whether each facility is listed or too costly.
-- uses: staged_facilities, cpa_by_facility
SELECT *, is_listed OR cpa > 100000 AS is_excluded
FROM (
    SELECT facility_code, facility_name, cpa,
        regexp_replace(facility_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') IN (
            SELECT regexp_replace(facility_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
            FROM excluded_facilities
        ) AS is_listed
    FROM staged_facilities LEFT JOIN cpa_by_facility USING (facility_name)
)
