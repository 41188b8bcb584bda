-- uses: replies
SELECT *, (sum(started - finished) OVER (ORDER BY minute_start))::BIGINT AS waiting
FROM (
    SELECT
        date_trunc('minute', sent_at + to_microseconds(wait_us * is_end)) AS minute_start,
        count(*) FILTER (is_end = 0) AS started,
        count(*) FILTER (is_end = 1) AS finished
    FROM replies, range(2) AS ends (is_end)
    WHERE wait_us IS NOT NULL
    GROUP BY ALL
)
