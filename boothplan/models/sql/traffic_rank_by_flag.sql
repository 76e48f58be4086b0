-- Rank and decile by average traffic.
-- uses: exact_traffic_ranks
SELECT facility_code, date_flag, above / below AS foot_traffic_avg, traffic_rank, facility_count,
    ceil(10 * traffic_rank / facility_count)::INT AS decile_rank
FROM exact_traffic_ranks
