-- A digest and the control figure of every row of the models that depend on an uploaded master.
-- uses: result_model_rows, traffic_decile_table, cpa_by_facility, decile_mapping, week_seasonal_index
-- uses: month_seasonal_index
FROM result_model_rows
UNION ALL SELECT 'traffic_decile_table', md5_number(r::VARCHAR), weekday_decile_rank FROM traffic_decile_table r
UNION ALL SELECT 'cpa_by_facility', md5_number(r::VARCHAR), trunc(cpa)::BIGINT FROM cpa_by_facility r
UNION ALL SELECT 'decile_mapping', md5_number(r::VARCHAR), decile_rank FROM decile_mapping r
UNION ALL SELECT 'week_seasonal_index', md5_number(r::VARCHAR), (avg_z_score * 10)::BIGINT FROM week_seasonal_index r
UNION ALL SELECT 'month_seasonal_index', md5_number(r::VARCHAR), (avg_z_score * 10)::BIGINT FROM month_seasonal_index r
