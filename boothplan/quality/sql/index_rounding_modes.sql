-- The weekly mean index under four rounding rules. Times 2^60, a double of this size is a whole number.
-- uses: week_index_totals
SELECT facility_code, month_no, week_number_monthly, date_flag, tenths / (10 * n) AS mean_index,
    (2 * tenths + n) // (2 * n) / 10 AS half_away,
    round_even(tenths / n, 0) / 10 AS half_even,
    ((20 * tenths + n) // (2 * n) + 5) // 10 / 10 AS nested,
    (((mean_index * 2 ** 60)::HUGEINT * 10 + (1::HUGEINT << 59)) >> 60) / 10 AS binary_exact,
    half_away = half_even AND half_even = nested AND nested = binary_exact AS all_agree
FROM week_index_totals
