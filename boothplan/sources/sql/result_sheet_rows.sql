-- Every result sheet row with its month, its typed fields and the standing of its upload.
-- uses: result_sheet_texts
SELECT r.*, opening.named_day AS start_date, closing.named_day AS end_date, entry.whole_number AS entry_number,
    month_key IS NOT NULL AND uploaded_at = min(uploaded_at) OVER (PARTITION BY month_key) AS is_first,
    month_key IS NOT NULL AND uploaded_at = max(uploaded_at) OVER (PARTITION BY month_key) AS is_latest,
    uploaded_at = max(uploaded_at) OVER (PARTITION BY sheet_name) AS is_latest_of_name,
    NOT regexp_full_match(coalesce(facility_name, ''), '[\t-\r\x85\pZ]*') AS is_named
FROM (
    SELECT *, nullif(
        regexp_replace(regexp_extract(sheet_name, '^[0-9]{4}[^0-9]?[0-9]{2}'), '[^0-9]', ''), ''
    ) AS month_key
    FROM result_sheets
) r
LEFT JOIN result_sheet_texts opening ON opening.text = start_text
LEFT JOIN result_sheet_texts closing ON closing.text = end_text
LEFT JOIN result_sheet_texts entry ON entry.text = entry_no
