-- The end of each chain of mappings, found by walking back from the final names.
WITH RECURSIVE successors AS (
    SELECT original_name, min(mapped_name) AS successor
    FROM name_mappings
    WHERE mapped_name <> original_name
    GROUP BY ALL
), walks(original_name, final_name, hop_count) AS (
    SELECT DISTINCT mapped_name, mapped_name, 0
    FROM name_mappings
    WHERE mapped_name NOT IN (SELECT original_name FROM successors)
    UNION ALL
    SELECT s.original_name, final_name, hop_count + 1
    FROM walks JOIN successors s ON s.successor = walks.original_name
)
SELECT *, final_name IS NULL AS in_cycle
FROM (SELECT DISTINCT original_name FROM name_mappings) LEFT JOIN walks USING (original_name)
