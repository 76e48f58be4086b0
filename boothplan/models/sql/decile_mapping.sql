-- The decile of each code for the nine known flags.
-- uses: traffic_rank_by_flag, traffic_decile_table
SELECT facility_code, facility_name, date_flag, decile_rank
FROM traffic_rank_by_flag JOIN traffic_decile_table USING (facility_code)
WHERE date_flag IN (
    '平日', '通常土日', '三連休', '飛び石祝日',
    'GW', 'お盆', '正月', '年末', 'ブラックフライデー'
)
