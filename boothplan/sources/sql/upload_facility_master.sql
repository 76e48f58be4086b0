-- The typed rows of the facility master sheets.
-- uses: master_sheet_rows
SELECT sheet_id, row_no,
    numbers['facility_code'] AS facility_code,
    texts['check_mark'] AS check_mark,
    texts['retail_data_sheet_name'] AS retail_data_sheet_name,
    texts['search_keyword_competitor_map'] AS search_keyword_competitor_map,
    texts['facility_name'] AS facility_name,
    texts['po_level'] AS po_level,
    texts['facility_category'] AS facility_category,
    texts['regional_office'] AS regional_office,
    texts['branch_office'] AS branch_office,
    texts['facility_address_raw'] AS facility_address_raw,
    texts['inshop_store_name'] AS inshop_store_name,
    texts['satellite'] AS satellite,
    texts['satellite_parent_store'] AS satellite_parent_store,
    texts['satellite_code'] AS satellite_code,
    texts['retail_store_1'] AS retail_store_1,
    texts['retail_store_2'] AS retail_store_2,
    texts['retail_store_3'] AS retail_store_3,
    texts['retail_internal_code_1'] AS retail_internal_code_1,
    texts['retail_internal_code_2'] AS retail_internal_code_2,
    texts['retail_internal_code_3'] AS retail_internal_code_3,
    texts['has_ds_or_satellite'] AS has_ds_or_satellite,
    truths['has_ds_or_satellite_bool'] AS has_ds_or_satellite_bool,
    texts['ds_flag'] AS ds_flag,
    truths['ds_bool'] AS ds_bool,
    texts['st_flag'] AS st_flag,
    truths['st_bool'] AS st_bool,
    texts['retail_flag'] AS retail_flag,
    truths['retail_bool'] AS retail_bool,
    texts['rival_a_flag'] AS rival_a_flag,
    truths['rival_a_bool'] AS rival_a_bool,
    texts['rival_b_flag'] AS rival_b_flag,
    truths['rival_b_bool'] AS rival_b_bool,
    texts['rival_c_flag'] AS rival_c_flag,
    truths['rival_c_bool'] AS rival_c_bool,
    texts['facility_group'] AS facility_group,
    texts['notes'] AS notes,
    texts['facility_category_2'] AS facility_category_2,
    texts['business_floor_area'] AS business_floor_area,
    texts['tenant_count'] AS tenant_count
FROM master_sheet_rows
WHERE sheet_name = 'facility_master' AND list_contains(filled, 'facility_code')
