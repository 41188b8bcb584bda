-- uses: constants, message_texts, texts, live_rules, hits, diagnoses
SELECT
    time_bucket(INTERVAL 15 MINUTE, broker_time) - quarters * INTERVAL 15 MINUTE AS window_start,
    count(*) AS messages,
    count(*) FILTER (rule_id IS NULL) AS misses,
    messages >= 5 AND misses * 100 > messages * 40 AS alert
FROM diagnoses, range(4) AS earlier (quarters)
GROUP BY window_start
