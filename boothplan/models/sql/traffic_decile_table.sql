-- Rounded average traffic and decile, with one pair of columns per flag.
-- uses: exact_traffic_ranks
SELECT facility_code,
    (SELECT min(facility_name) FROM traffic_daily t WHERE t.facility_code = r.facility_code) AS facility_name,
    averages['平日'] AS weekday_foot_traffic_avg,
    averages['通常土日'] AS regular_weekend_foot_traffic_avg,
    averages['三連休'] AS three_day_holiday_foot_traffic_avg,
    averages['飛び石祝日'] AS bridge_holiday_foot_traffic_avg,
    averages['GW'] AS gw_foot_traffic_avg,
    averages['お盆'] AS obon_foot_traffic_avg,
    averages['正月'] AS new_year_foot_traffic_avg,
    averages['年末'] AS year_end_foot_traffic_avg,
    averages['ブラックフライデー'] AS black_friday_foot_traffic_avg,
    deciles['平日'] AS weekday_decile_rank,
    deciles['通常土日'] AS regular_weekend_decile_rank,
    deciles['三連休'] AS three_day_holiday_decile_rank,
    deciles['飛び石祝日'] AS bridge_holiday_decile_rank,
    deciles['GW'] AS gw_decile_rank,
    deciles['お盆'] AS obon_decile_rank,
    deciles['正月'] AS new_year_decile_rank,
    deciles['年末'] AS year_end_decile_rank,
    deciles['ブラックフライデー'] AS black_friday_decile_rank
FROM (
    SELECT facility_code,
        map(list(date_flag), list((sign(above) * ((2 * abs(above) + below) // (2 * below)))::BIGINT)) AS averages,
        map(list(date_flag), list(ceil(10 * traffic_rank / facility_count)::INT)) AS deciles
    FROM exact_traffic_ranks
    GROUP BY ALL
) r
