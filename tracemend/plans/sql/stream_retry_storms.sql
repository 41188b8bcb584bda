-- uses: archived_texts
SELECT min(request_offset) AS first_offset, account_id, min(sent_at) AS started_at,
    max(sent_at) AS ended_at, count(*) AS requests
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account_id, error ORDER BY sent_at) AS run
    FROM (
        SELECT *, epoch_us(sent_at) - epoch_us(lag(sent_at) OVER (
            PARTITION BY account_id, error ORDER BY sent_at)) > 120000000 AS opens
        FROM inputs
        WHERE account_id IS NOT NULL AND sent_at IS NOT NULL AND error IS NOT NULL
    )
)
GROUP BY account_id, error, run
HAVING count(*) >= 5
