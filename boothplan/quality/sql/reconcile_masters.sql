-- Multiset matches between each stored master and its uploaded edition.
-- uses: master_row_counts
SELECT table_name, compared_columns,
    coalesce(sum(on_left), 0)::BIGINT AS left_rows, coalesce(sum(on_right), 0)::BIGINT AS right_rows,
    coalesce(sum(least(on_left, on_right)), 0)::BIGINT AS matched,
    left_rows - matched AS left_only, right_rows - matched AS right_only, left_only + right_only = 0 AS is_equal
FROM (VALUES
    ('facility_master', 'facility_code,facility_name,po_level,regional_office'),
    ('name_mappings', 'original_name,mapped_name'),
    ('traffic_totals', 'facility_code,facility_name,foot_traffic_total'),
    ('target_cpa', 'facility_name,cpa')
) compared(table_name, compared_columns)
LEFT JOIN master_row_counts USING (table_name)
GROUP BY table_name, compared_columns
