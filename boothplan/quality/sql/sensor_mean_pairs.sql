-- Each sensor row's shown and recomputed average, and how many doubles apart they are.
SELECT *, abs(
    sign(annual_avg) * abs(annual_avg)::BIT::BIGINT::HUGEINT
    - sign(recomputed_avg) * abs(recomputed_avg)::BIT::BIGINT
)::DECIMAL(20, 0) AS ulp_distance
FROM (
    SELECT facility_code, facility_name, annual_avg, list_sum(counts) / list_count(counts) AS recomputed_avg
    FROM (SELECT *, list_value(*COLUMNS('^d_[0-9_]+$')) AS counts FROM traffic_daily)
    WHERE list_count(counts) > 0 AND isfinite(annual_avg)
)
