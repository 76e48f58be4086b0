-- Failures of every declared not-null and unique test.
-- uses: seasonal_index, traffic_decile_table
WITH outcomes(table_name, column_name, test_name, failures) AS (
    SELECT 'facility_master', name, 'not_null', value FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM (SELECT facility_code, facility_name FROM facility_master)
    ) ON *)
    UNION ALL
    SELECT 'facility_actuals', name, 'not_null', value FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM (SELECT source_sheet_name, facility_name FROM facility_actuals)
    ) ON *)
    UNION ALL
    SELECT 'name_mappings', name, 'not_null', value FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM (SELECT original_name, mapped_name FROM name_mappings)
    ) ON *)
    UNION ALL
    SELECT 'target_cpa', name, 'not_null', value FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM (SELECT facility_name, cpa FROM target_cpa)
    ) ON *)
    UNION ALL
    SELECT 'excluded_facilities', name, 'not_null', value FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM (SELECT facility_name FROM excluded_facilities)
    ) ON *)
    UNION ALL
    SELECT 'date_master', name, 'not_null', value FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM (SELECT * EXCLUDE (holiday_name, latest_updated_at) FROM date_master)
    ) ON *)
    UNION ALL
    SELECT 'seasonal_index', name, 'not_null', value FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM (SELECT * FROM seasonal_index)
    ) ON *)
    UNION ALL
    SELECT 'traffic_decile_table', name, 'not_null', value FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM (SELECT * FROM traffic_decile_table)
    ) ON *)
    UNION ALL
    SELECT 'facility_master', 'facility_code', 'unique', count(*)
    FROM (SELECT 1 FROM facility_master GROUP BY facility_code HAVING count(facility_code) > 1)
    UNION ALL
    SELECT 'traffic_decile_table', 'facility_code', 'unique', count(*)
    FROM (SELECT 1 FROM traffic_decile_table GROUP BY facility_code HAVING count(facility_code) > 1)
    UNION ALL
    SELECT 'date_master', 'calendar_date', 'unique', count(*)
    FROM (SELECT 1 FROM date_master GROUP BY calendar_date HAVING count(calendar_date) > 1)
)
SELECT *, failures = 0 AS passed FROM outcomes
