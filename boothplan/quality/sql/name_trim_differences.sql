-- Names on which the two ways of trimming disagree.
WITH names AS (
    SELECT table_name, raw_name, trim(raw_name, ' ') AS space_trimmed,
        regexp_replace(raw_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS unicode_trimmed,
        count(*) AS row_count
    FROM (
        SELECT 'facility_actuals' AS table_name, facility_name AS raw_name FROM facility_actuals
        UNION ALL SELECT 'facility_master', facility_name FROM facility_master
        UNION ALL SELECT 'target_cpa', facility_name FROM target_cpa
        UNION ALL SELECT 'excluded_facilities', facility_name FROM excluded_facilities
    )
    GROUP BY ALL
)
SELECT *, unicode_trimmed IN (SELECT unicode_trimmed FROM names WHERE table_name = 'facility_master') AS in_master
FROM names
WHERE space_trimmed <> unicode_trimmed
