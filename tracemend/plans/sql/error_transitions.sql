-- uses: constants, archived_texts, texts, sessions
SELECT from_type, to_type, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS probability
FROM (
    SELECT error_type AS from_type, lead(error_type, 1, 'END') OVER (
        PARTITION BY account_id, session ORDER BY sent_at, request_offset) AS to_type
    FROM sessions
)
GROUP BY from_type, to_type
