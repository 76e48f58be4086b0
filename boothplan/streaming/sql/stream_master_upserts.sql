-- The facility table once all sheets have arrived.
-- uses: upload_facility_master
SELECT facility_code, facility_name, po_level, regional_office, branch_office,
    if(facility_code IN (SELECT facility_code FROM facility_master), 'updated', 'inserted') AS origin
FROM upload_facility_master JOIN master_sheets USING (sheet_id, row_no)
WHERE facility_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY facility_code ORDER BY uploaded_at DESC, sheet_id DESC, row_no DESC) = 1
UNION ALL
SELECT facility_code, facility_name, po_level, regional_office, branch_office, 'stored'
FROM facility_master ANTI JOIN upload_facility_master USING (facility_code)
