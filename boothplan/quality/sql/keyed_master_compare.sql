-- The stored facility master against its uploaded edition, code by code.
-- uses: upload_facility_master
WITH editions AS (
    SELECT facility_code, sheet_id IS NULL AS is_left, count(*) OVER code AS copies,
        list_transform([facility_name, po_level, regional_office], lambda cell:
            if(cell IN ('#N/A', '#NAME?', '#REF!', '#VALUE!', '#DIV/0!', '#NUM!', '#NULL!'), NULL, cell)) AS cells
    FROM (FROM facility_master UNION ALL BY NAME FROM upload_facility_master)
    WHERE facility_code IS NOT NULL
    WINDOW code AS (PARTITION BY facility_code, sheet_id IS NULL)
    QUALIFY row_number() OVER (code ORDER BY sheet_id, row_no) = 1
)
SELECT facility_code,
    CASE WHEN r.copies IS NULL THEN 'left_only' WHEN l.copies IS NULL THEN 'right_only' ELSE 'both' END AS presence,
    coalesce(r.copies, 0) AS right_rows,
    if(presence = 'both', l.cells[1] IS DISTINCT FROM r.cells[1], NULL) AS name_differs,
    if(presence = 'both', l.cells[2] IS DISTINCT FROM r.cells[2], NULL) AS po_level_differs,
    if(presence = 'both', l.cells[3] IS DISTINCT FROM r.cells[3], NULL) AS regional_office_differs
FROM (FROM editions WHERE is_left) l FULL JOIN (FROM editions WHERE NOT is_left) r USING (facility_code)
