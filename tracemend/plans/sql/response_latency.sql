-- uses: replies
SELECT day, tier, len(waits) AS requests,
    waits[(50 * len(waits) + 99) // 100] AS p50_us,
    waits[(95 * len(waits) + 99) // 100] AS p95_us,
    waits[(99 * len(waits) + 99) // 100] AS p99_us,
    waits[-1] AS max_us
FROM (
    SELECT sent_at::DATE AS day, if(starts_with(fix, '[LLM] '), 'model', 'other') AS tier,
        list(wait_us ORDER BY wait_us) AS waits
    FROM replies
    WHERE wait_us IS NOT NULL
    GROUP BY ALL
)
