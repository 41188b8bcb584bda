-- uses: constants, archived_texts, texts, builtin_rules, hits, diagnoses, stand_in
SELECT excerpt, count(*) AS requests,
    CASE n % 5 WHEN 0 THEN NULL WHEN 1 THEN '' ELSE 'hint ' || n END AS completion, n % 5 = 0 AS failed
FROM resolved
WHERE rule_id IS NULL
GROUP BY excerpt, n
