-- uses: constants, archived_texts, texts, builtin_rules, hits, diagnoses
SELECT day, count(*) AS requests, count(prompt) AS misses, count(DISTINCT prompt) AS distinct_prompts,
    count(DISTINCT prompt) FILTER (day = first_day) AS new_prompts
FROM (
    SELECT *, min(day) OVER (PARTITION BY prompt) AS first_day
    FROM (SELECT sent_at::DATE AS day, if(rule_id IS NULL, excerpt, NULL) AS prompt FROM diagnoses)
    WHERE day IS NOT NULL
)
GROUP BY day
