-- Every data row of the master sheets, with maps from header to cell, to number and to truth value.
WITH sheet_rows AS (
    SELECT *, if(sheet_name IN ('facility_master', 'name_mappings'), 2, 1) AS header_row FROM master_sheets
), headers AS (
    SELECT sheet_name, sheet_id, min(place) AS place,
        regexp_replace(coalesce(title, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS header
    FROM (
        SELECT sheet_name, sheet_id, unnest(titles) AS title, generate_subscripts(titles, 1) AS place
        FROM (SELECT *, list_append(cells, '') AS titles FROM sheet_rows WHERE row_no = header_row)
    )
    GROUP BY ALL
), named AS (
    SELECT sheet_name, sheet_id, row_no, uploaded_at, header, cells[place] AS cell,
        regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS bare,
        regexp_replace(regexp_replace(cell, '[,，]', '', 'g'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS digits
    FROM sheet_rows JOIN headers USING (sheet_name, sheet_id)
    WHERE row_no > header_row
)
SELECT sheet_name, sheet_id, row_no, uploaded_at, list(header) FILTER (bare <> '') AS filled,
    map_from_entries(list((header, cell))) AS texts,
    map_from_entries(list((header, CASE WHEN regexp_full_match(digits, '[+-]?[0-9]{1,18}(\.[0-9]+)?')
        THEN round(digits::DECIMAL(38, 18))::BIGINT END))) AS numbers,
    map_from_entries(list((header, CASE WHEN lower(bare) IN ('true', '1', '1.0') THEN true
        WHEN lower(bare) IN ('false', '0', '0.0') THEN false END))) AS truths
FROM named
GROUP BY ALL
