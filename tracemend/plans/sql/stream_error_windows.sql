-- uses: constants, archived_texts, texts
SELECT time_bucket(INTERVAL 10 MINUTE, sent_at) AS window_start, error_type, count(*) AS requests
FROM texts
WHERE sent_at IS NOT NULL
GROUP BY ALL
