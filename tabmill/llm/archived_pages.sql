-- What reading the archives back gives: each page's payload, and whether it repeats a later page.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        nullif(max(page_id) OVER (PARTITION BY html), page_id) AS later_copy
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 1000 AND later_copy IS NOT NULL, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', later_copy, NULL) AS refers_to,
    if(record_type = 'revisit', 1, greatest(ceil(payload_bytes / 65536), 1))::INT AS chunks
FROM payloads
