WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), digests AS (
    SELECT page_id, strlen(payload) AS payload_bytes, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY payload) AS original
    FROM payloads
), quintets AS (
    SELECT *, [('0b' || substr(bits, place, 5))::INTEGER FOR place IN range(1, 160, 5)] AS digits FROM digests
)
SELECT page_id, payload_bytes,
    array_to_string([substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', digit + 1, 1) FOR digit IN digits], '')
        AS payload_digest,
    IF(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM quintets
