-- Slots and facilities per value of the exclusion flag.
-- uses: facility_exclusions
SELECT coalesce(is_excluded::TEXT, 'unknown') AS flag_value, count(*) AS slot_rows,
    count(DISTINCT facility_code) AS facility_count,
    count(DISTINCT facility_code) FILTER (is_listed) AS listed_facilities
FROM facility_exclusions, date_master, benchmark_periods
GROUP BY ALL
