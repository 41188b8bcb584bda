-- uses: constants, archived_texts, texts, live_rules, hits, diagnoses
WITH attempts AS (
    SELECT DISTINCT account_id, sent_at, error, rule_id
    FROM diagnoses
    WHERE account_id IS NOT NULL AND sent_at IS NOT NULL AND error IS NOT NULL
)
SELECT rule_id, count(*) AS attempts, count(*) FILTER (recurs) AS recurred,
    count(*) FILTER (recurs) / count(*) AS recurrence
FROM (
    SELECT rule_id, EXISTS (
        SELECT * FROM attempts again
        WHERE again.account_id = tried.account_id AND again.error = tried.error
            AND again.sent_at > tried.sent_at AND again.sent_at <= tried.sent_at + INTERVAL 10 MINUTE
    ) AS recurs
    FROM attempts tried
)
GROUP BY rule_id
