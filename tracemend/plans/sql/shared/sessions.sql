-- The timed requests of each account, numbered by session.
sessions AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY account_id ORDER BY sent_at, request_offset) AS session
    FROM (
        SELECT *, epoch_us(sent_at) - epoch_us(lag(sent_at) OVER (
            PARTITION BY account_id ORDER BY sent_at, request_offset)) > 1800000000 AS opens
        FROM texts
        WHERE account_id IS NOT NULL AND sent_at IS NOT NULL
    )
)
