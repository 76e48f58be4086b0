-- Linked spellings, each with the smallest name that it can reach.
-- uses: staged_facilities
WITH RECURSIVE links(name, other) AS (
    SELECT original_name, mapped_name FROM name_mappings
    UNION ALL
    SELECT mapped_name, original_name FROM name_mappings
), reach(name, other) AS (
    SELECT name, name FROM links
    UNION
    SELECT reach.name, links.other FROM reach JOIN links ON links.name = reach.other
)
SELECT facility_name, group_name, count(*) OVER linked AS group_size,
    coalesce(sum(namesakes) OVER linked, 0)::BIGINT AS master_facilities
FROM (SELECT name AS facility_name, min(other) AS group_name FROM reach GROUP BY ALL)
LEFT JOIN (SELECT facility_name, count(*) AS namesakes FROM staged_facilities GROUP BY ALL) USING (facility_name)
WINDOW linked AS (PARTITION BY group_name)
