WITH texts AS (
    SELECT doc_id, item_id::VARCHAR AS item_id,
        regexp_extract_all({{ascii_lower_text}}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
words AS (
    SELECT text_no, doc_id, item_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM (SELECT *, row_number() OVER () AS text_no FROM texts)
),
widths AS (
    SELECT DISTINCT least(n_words, 10) AS width FROM words WHERE doc_id IS NULL
),
windows AS (
    SELECT doc_id, item_id, place, width, string_agg(word, ' ') OVER onward AS passage
    FROM words JOIN widths ON doc_id IS NOT NULL OR width = least(n_words, 10)
    WINDOW onward AS (
        PARTITION BY text_no, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
    )
    QUALIFY place + width - 1 <= n_words
),
hit_words AS (
    SELECT found.doc_id, item.item_id, unnest(range(found.place, found.place + found.width)) AS hit
    FROM windows found JOIN windows item USING (passage)
    WHERE found.doc_id IS NOT NULL AND item.doc_id IS NULL
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM hit_words
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
