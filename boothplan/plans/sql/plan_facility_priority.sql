-- Ranks by cost, by target and by their sum, per office and month.
-- uses: plan_facility_profile
WITH ranks AS (
    SELECT plan_month, facility_code, facility_name, po_level, regional_office, branch_office, cpa,
        monthly_event_limit, operating_days, rank() OVER (office ORDER BY cpa) AS cpa_rank,
        if(avg_weekday_target IS NULL, NULL,
            rank() OVER (office ORDER BY avg_weekday_target DESC)) AS weekday_rank,
        if(avg_regular_weekend_target IS NULL, NULL,
            rank() OVER (office ORDER BY avg_regular_weekend_target DESC)) AS regular_weekend_rank,
        if(avg_three_day_holiday_target IS NULL, NULL,
            rank() OVER (office ORDER BY avg_three_day_holiday_target DESC)) AS three_day_holiday_rank,
        if(avg_bridge_holiday_target IS NULL, NULL,
            rank() OVER (office ORDER BY avg_bridge_holiday_target DESC)) AS bridge_holiday_rank,
        if(avg_gw_target IS NULL, NULL,
            rank() OVER (office ORDER BY avg_gw_target DESC)) AS gw_rank,
        if(avg_obon_target IS NULL, NULL,
            rank() OVER (office ORDER BY avg_obon_target DESC)) AS obon_rank,
        if(avg_new_year_target IS NULL, NULL,
            rank() OVER (office ORDER BY avg_new_year_target DESC)) AS new_year_rank,
        if(avg_year_end_target IS NULL, NULL,
            rank() OVER (office ORDER BY avg_year_end_target DESC)) AS year_end_rank,
        if(avg_black_friday_target IS NULL, NULL,
            rank() OVER (office ORDER BY avg_black_friday_target DESC)) AS black_friday_rank
    FROM plan_facility_profile
    WINDOW office AS (PARTITION BY regional_office, plan_month)
), sums AS (
    SELECT *,
        cpa_rank + weekday_rank AS weekday_rank_sum,
        cpa_rank + regular_weekend_rank AS regular_weekend_rank_sum,
        cpa_rank + three_day_holiday_rank AS three_day_holiday_rank_sum,
        cpa_rank + bridge_holiday_rank AS bridge_holiday_rank_sum,
        cpa_rank + gw_rank AS gw_rank_sum,
        cpa_rank + obon_rank AS obon_rank_sum,
        cpa_rank + new_year_rank AS new_year_rank_sum,
        cpa_rank + year_end_rank AS year_end_rank_sum,
        cpa_rank + black_friday_rank AS black_friday_rank_sum
    FROM ranks
)
SELECT *,
    if(weekday_rank IS NULL, NULL,
        rank() OVER (office ORDER BY weekday_rank_sum)) AS weekday_priority,
    if(regular_weekend_rank IS NULL, NULL,
        rank() OVER (office ORDER BY regular_weekend_rank_sum)) AS regular_weekend_priority,
    if(three_day_holiday_rank IS NULL, NULL,
        rank() OVER (office ORDER BY three_day_holiday_rank_sum)) AS three_day_holiday_priority,
    if(bridge_holiday_rank IS NULL, NULL,
        rank() OVER (office ORDER BY bridge_holiday_rank_sum)) AS bridge_holiday_priority,
    if(gw_rank IS NULL, NULL,
        rank() OVER (office ORDER BY gw_rank_sum)) AS gw_priority,
    if(obon_rank IS NULL, NULL,
        rank() OVER (office ORDER BY obon_rank_sum)) AS obon_priority,
    if(new_year_rank IS NULL, NULL,
        rank() OVER (office ORDER BY new_year_rank_sum)) AS new_year_priority,
    if(year_end_rank IS NULL, NULL,
        rank() OVER (office ORDER BY year_end_rank_sum)) AS year_end_priority,
    if(black_friday_rank IS NULL, NULL,
        rank() OVER (office ORDER BY black_friday_rank_sum)) AS black_friday_priority
FROM sums
WINDOW office AS (PARTITION BY regional_office, plan_month)
