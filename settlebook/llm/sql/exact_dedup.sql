WITH squeezed AS (
    SELECT
        doc_id,
        length(coalesce(text, '')) AS n_chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS text
    FROM documents
)
SELECT
    doc_id,
    first_value(doc_id) OVER by_preference AS keep_id,
    count(*) OVER (PARTITION BY text) AS group_size,
    row_number() OVER by_preference = 1 AS kept,
    sha256(text) AS text_sha256
FROM squeezed
WINDOW by_preference AS (PARTITION BY text ORDER BY n_chars DESC, doc_id NULLS LAST)
