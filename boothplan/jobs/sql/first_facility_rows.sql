-- The first uploaded row of each facility code.
-- uses: upload_facility_master
FROM upload_facility_master
WHERE facility_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY facility_code ORDER BY sheet_id, row_no) = 1
