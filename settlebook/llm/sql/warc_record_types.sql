WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
),
compared AS (
    SELECT
        *,
        min(page_id) OVER (PARTITION BY payload) AS first_id,
        strlen(payload) >= 100 AS is_large
    FROM payloads
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha256(payload) AS payload_digest,
    if(is_large AND page_id IS DISTINCT FROM first_id, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM compared
