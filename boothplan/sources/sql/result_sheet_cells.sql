-- Every non-null day cell with its date and what cleansing makes of it.
-- uses: result_sheet_rows, result_sheet_texts
SELECT c.* EXCLUDE (day_headers), header.named_day AS event_date,
    CASE
        WHEN NOT is_named THEN 'blank_facility'
        WHEN header.named_day IS NULL THEN 'no_date_header'
        WHEN word = '' THEN 'empty'
        WHEN word IN ('＠', '@', '中止', '確認中') THEN 'status'
        WHEN word = 'なし' THEN 'zero_word'
        WHEN regexp_full_match(replace(word, ',', ''), '[+-]?[0-9]{1,18}(\.[0-9]+)?') THEN 'number'
        ELSE 'unreadable'
    END AS outcome,
    CASE outcome
        WHEN 'zero_word' THEN 0
        WHEN 'number' THEN round(round(replace(word, ',', '')::DECIMAL(38, 18), 4))::BIGINT
    END AS actual_value
FROM (
    SELECT *, day_column[5:]::INT AS day_no, trim(cell, ' ') AS word
    FROM (UNPIVOT result_sheet_rows ON COLUMNS('^day_[0-9]+$') INTO NAME day_column VALUE cell)
) c
LEFT JOIN result_sheet_texts header ON header.text = day_headers[day_no]
