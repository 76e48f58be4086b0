-- Each document's add-one word score, learnt from the documents that are not held out.
-- The table documents needs a column held_out, since DuckDB has no CRC-32.
WITH tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS learnt FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(learnt), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(learnt) AS n_known, train_tokens,
    sum(log10((coalesce(learnt, 0) + 1) / (train_tokens + vocabulary + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
