SELECT topic, position + 1 AS first_missing, following - 1 AS last_missing,
    following - position - 1 AS missing
FROM (
    SELECT *, lead(position) OVER (PARTITION BY topic ORDER BY position) AS following
    FROM (
        SELECT 'request_topic' AS topic, request_offset AS position FROM request_topic
        UNION ALL
        SELECT 'response_topic', response_offset FROM response_topic
    )
)
WHERE following > position + 1
