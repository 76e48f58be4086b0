-- The mean cost per contract of each staged name.
SELECT replace(trim(facility_name, ' '), '・', '･') AS facility_name, sum(cpa) / count(cpa) AS cpa
FROM target_cpa
GROUP BY ALL
