WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({{ascii_lower_text}}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM texts
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER onward AS shingle
    FROM words
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(n_words - 3, 1)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
shared AS (
    SELECT one.doc_id, other.doc_id AS partner, count(*) AS n_shared
    FROM shingles one JOIN shingles other USING (shingle)
    WHERE one.doc_id <> other.doc_id
    GROUP BY ALL
),
links AS (
    SELECT shared.doc_id, partner
    FROM shared
    JOIN sizes one ON one.doc_id = shared.doc_id
    JOIN sizes other ON other.doc_id = partner
    WHERE 100 * n_shared >= 85 * (one.n_shingles + other.n_shingles - n_shared)
),
reachable (doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT partner, origin FROM reachable JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles,
    (SELECT min(origin) FROM reachable WHERE reachable.doc_id = sizes.doc_id) AS component_id
FROM sizes
