-- The size figures of the facility master sheets, as numbers.
-- uses: master_sheet_rows
SELECT sheet_id, row_no,
    numbers['facility_code'] AS facility_code,
    texts['facility_name'] AS facility_name,
    texts['facility_category'] AS facility_category,
    texts['facility_group'] AS facility_group,
    texts['facility_category_2'] AS size_class,
    nullif(regexp_extract(
        regexp_replace(texts['business_floor_area'], '[,，]', '', 'g'),
        '^[\t-\r\x85\pZ]*([+-]?[0-9]{1,18}(\.[0-9]+)?)', 1
    ), '')::DOUBLE AS floor_area_sqm,
    numbers['tenant_count'] AS tenant_count
FROM master_sheet_rows
WHERE sheet_name = 'facility_master' AND list_contains(filled, 'facility_code')
