-- The data lines of the relation "landed", with their fields as text and as each type.
SELECT *,
    [CASE WHEN regexp_full_match(f, '[+-]?[0-9]+') THEN TRY_CAST(f AS BIGINT) END
        FOR f IN texts] AS wholes,
    [CASE WHEN regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST(f AS DOUBLE)) THEN TRY_CAST(f AS DOUBLE) END
        FOR f IN texts] AS numbers,
    [CASE WHEN regexp_full_match(f, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND f NOT LIKE '0000%'
        THEN TRY_CAST(f AS DATE) END
        FOR f IN texts] AS dates
FROM (
    SELECT *,
        [nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS texts
    FROM landed
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
)
