-- Row count and control total of every stored model.
-- uses: seasonal_index, traffic_decile_table, canonical_actuals, daily_actuals, cpa_by_facility,
-- uses: decile_mapping, facility_period_average, decile_benchmark, week_seasonal_index,
-- uses: month_seasonal_index, planning_snapshot, performance_slots
SELECT model, layer, row_count, coalesce(total, 0)::BIGINT AS value_sum
FROM (
    SELECT 'seasonal_index', 'raw', count(*), sum((z_score * 10)::BIGINT)
    FROM seasonal_index
    UNION ALL
    SELECT 'traffic_decile_table', 'raw', count(*), sum(weekday_decile_rank)
    FROM traffic_decile_table
    UNION ALL
    SELECT 'canonical_actuals', 'intermediate', count(*), sum(actual_value)
    FROM canonical_actuals
    UNION ALL
    SELECT 'daily_actuals', 'intermediate', count(*), sum(actual)
    FROM daily_actuals
    UNION ALL
    SELECT 'cpa_by_facility', 'intermediate', count(*), sum((trunc(cpa))::BIGINT)
    FROM cpa_by_facility
    UNION ALL
    SELECT 'decile_mapping', 'intermediate', count(*), sum(decile_rank)
    FROM decile_mapping
    UNION ALL
    SELECT 'facility_period_average', 'intermediate', count(*), sum(avg_actual)
    FROM facility_period_average
    UNION ALL
    SELECT 'decile_benchmark', 'intermediate', count(*), sum(p50)
    FROM decile_benchmark
    UNION ALL
    SELECT 'week_seasonal_index', 'intermediate', count(*), sum((avg_z_score * 10)::BIGINT)
    FROM week_seasonal_index
    UNION ALL
    SELECT 'month_seasonal_index', 'intermediate', count(*), sum((avg_z_score * 10)::BIGINT)
    FROM month_seasonal_index
    UNION ALL
    SELECT 'planning_snapshot', 'intermediate', count(*), sum(standard_target)
    FROM planning_snapshot
    UNION ALL
    SELECT 'performance_slots', 'mart', count(*), sum(standard_target_seasonal)
    FROM performance_slots
) totals(model, layer, row_count, total)
