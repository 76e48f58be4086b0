-- The ten best documents for each benchmark item by BM25 in whole numbers, from scoring every document.
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), uses AS (
    SELECT is_item, id, term, count(*) AS tf
    FROM (
        SELECT is_item, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM texts
    )
    GROUP BY ALL
), postings AS (
    SELECT
        id AS doc_id, term, tf,
        (sum(tf) OVER (PARTITION BY id))::BIGINT AS doc_terms,
        count(*) OVER (PARTITION BY term) AS holders,
        (SELECT count(DISTINCT id) FROM uses WHERE NOT is_item) AS all_documents,
        (SELECT sum(tf)::BIGINT FROM uses WHERE NOT is_item) AS all_terms
    FROM uses
    WHERE NOT is_item
), scores AS (
    SELECT
        item.id AS item_id, doc_id,
        sum(
            item.tf * floor(1000 * ln((2 * all_documents + 2) / (2 * holders + 1)))::BIGINT
            * (1000000000 * postings.tf
                // (1000 * postings.tf + 8 * (25 + 75 * doc_terms * all_documents // all_terms)))
        )::BIGINT AS score
    FROM uses AS item JOIN postings USING (term)
    WHERE item.is_item
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
