-- What the archives have to say of each page, taken from the pages themselves.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY html) AS original FROM pages
),
referring AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000 AND page_id < original THEN original END AS refers_to FROM payloads
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha1(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
    refers_to
FROM referring
