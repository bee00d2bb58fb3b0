WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    -- Five hexadecimal digits make four of base 32.
    array_to_string(
        [
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
                1 + ((('0x' || substr(sha1(payload), 1 + place // 4 * 5, 5))::BIGINT >> (15 - place % 4 * 5)) & 31)
            ]
            FOR place IN range(32)
        ],
        ''
    ) AS payload_digest,
    if(page_id = response, 'response', 'revisit') AS record_type,
    nullif(response, page_id) AS refers_to
FROM payloads
