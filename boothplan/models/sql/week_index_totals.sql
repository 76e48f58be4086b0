-- The daily indices summed in tenths per week, with unknown codes pooled.
-- uses: seasonal_index, staged_facilities
SELECT f.facility_code, f.facility_name, month_no, week_number_monthly, date_flag,
    sum((z_score * 10)::BIGINT) AS tenths, count(*) AS n
FROM seasonal_index i LEFT JOIN staged_facilities f ON f.facility_code = i.facility_code
GROUP BY ALL
