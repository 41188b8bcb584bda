-- uses: replies
SELECT *, answered / requests AS share, sum(answered) OVER day / sum(requests) OVER day AS share_24h
FROM (
    SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS requests,
        count(*) FILTER (wait_us <= 30000000) AS answered
    FROM replies
    GROUP BY ALL
)
WINDOW day AS (ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING)
