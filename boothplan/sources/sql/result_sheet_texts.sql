-- What each header, date and number text of the result sheets reads as.
SELECT text,
    CASE WHEN regexp_full_match(digits, '[+-]?[0-9]{1,18}(\.[0-9]+)?') THEN round(digits::DECIMAL(38, 18))::BIGINT
    END AS whole_number,
    CASE WHEN regexp_full_match(bare, '[0-9]{4}[-/年][0-9]{1,2}[-/月][0-9]{1,2}日?') AND bare NOT LIKE '0000%'
        THEN TRY_CAST(regexp_replace(rtrim(bare, '日'), '[/年月]', '-', 'g') AS DATE)
    END AS named_day
FROM (
    SELECT text, regexp_replace(text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS bare,
        regexp_replace(regexp_replace(text, '[,，]', '', 'g'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS digits
    FROM (
        SELECT DISTINCT unnest(list_concat(day_headers, [start_text, end_text, entry_no])) AS text
        FROM result_sheets
    )
)
