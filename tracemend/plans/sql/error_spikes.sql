-- uses: constants, archived_texts, texts
SELECT *, coalesce(sum(requests) OVER (
    PARTITION BY error_type ORDER BY hour_start
    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0) / 24 AS baseline
FROM (
    SELECT error_type, date_trunc('hour', sent_at) AS hour_start, count(*) AS requests,
        count(DISTINCT account_id) AS accounts
    FROM texts
    WHERE sent_at IS NOT NULL
    GROUP BY ALL
)
QUALIFY requests >= 5 AND requests > 4 * baseline
