-- uses: constants, archived_texts, texts, sessions
SELECT account_id, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS requests,
    count(DISTINCT error_type) AS distinct_types,
    first(error_type ORDER BY sent_at, request_offset) AS first_type,
    last(error_type ORDER BY sent_at, request_offset) AS last_type
FROM sessions
GROUP BY account_id, session
