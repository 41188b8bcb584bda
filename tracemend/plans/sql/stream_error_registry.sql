-- uses: constants, archived_texts, texts
SELECT signature, min(sent_at) AS first_seen, max(sent_at) AS last_seen,
    first(request_offset ORDER BY sent_at, request_offset) AS first_offset, count(*) AS requests
FROM texts
WHERE sent_at IS NOT NULL AND signature IS NOT NULL
GROUP BY signature
