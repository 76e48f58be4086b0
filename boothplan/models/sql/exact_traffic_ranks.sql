-- Each code's average traffic per flag as a fraction, ranked by comparing it with every other.
-- uses: traffic_shares
WITH fractions AS (
    SELECT facility_code, date_flag, sign(code_sum) * total_sum * sum(sensor_count) AS above,
        greatest(abs(code_sum), 1) * total_count * count(*) AS below
    FROM traffic_shares
    WHERE date_flag IS NOT NULL
    GROUP BY facility_code, date_flag, code_sum, total_sum, total_count
)
SELECT own.*, 1 + count(*) FILTER (other.above * own.below > own.above * other.below) AS traffic_rank,
    count(*) AS facility_count
FROM fractions own JOIN fractions other USING (date_flag)
GROUP BY ALL
