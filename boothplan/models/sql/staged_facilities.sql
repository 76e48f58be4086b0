-- The facility master with trimmed names.
SELECT facility_code, trim(facility_name, ' ') AS facility_name, po_level, regional_office, branch_office
FROM facility_master
