-- One row per upload of a result sheet.
-- uses: result_sheet_rows, result_sheet_texts
WITH uploads AS (
    SELECT sheet_name, uploaded_at, count(*) AS row_count, month_key IS NOT NULL AS is_month_sheet, is_latest,
        regexp_extract(sheet_name, '^[\t-\r\x85\pZ]*([0-9]{4})[^0-9]*([0-9]{1,2})', ['yyyy', 'mm']) AS guess
    FROM result_sheet_rows
    GROUP BY ALL
), dates AS (
    SELECT sheet_name, uploaded_at, named_day
    FROM (SELECT DISTINCT sheet_name, uploaded_at, unnest(day_headers) AS text FROM result_sheets)
    JOIN result_sheet_texts USING (text)
)
SELECT sheet_name, uploaded_at, row_count,
    if(guess.yyyy = '', regexp_replace(sheet_name, '[^0-9]', '', 'g')[:6], guess.yyyy || lpad(guess.mm, 2, '0'))
        AS month_key,
    is_month_sheet, is_latest AS is_current, count(DISTINCT named_day)::INT AS date_columns,
    min(named_day) AS first_date, max(named_day) AS last_date
FROM uploads LEFT JOIN dates USING (sheet_name, uploaded_at)
GROUP BY ALL
