-- uses: constants, archived_texts, texts, builtin_rules, hits, diagnoses
SELECT ['day_type', 'day', 'type', 'all'][grouping(day, error_type) + 1] AS level, day, error_type,
    count(*) AS requests, count(DISTINCT account_id) AS accounts, count(rule_id) / count(*) AS coverage
FROM (SELECT *, sent_at::DATE AS day FROM diagnoses)
GROUP BY CUBE (day, error_type)
HAVING count(*) > 0
