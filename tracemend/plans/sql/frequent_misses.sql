-- uses: constants, archived_texts, texts, live_rules, hits, diagnoses
SELECT signature, (row_number() OVER (ORDER BY count(*) DESC, signature))::INT AS place,
    count(*) AS requests, count(DISTINCT account_id) AS accounts, min(request_offset) AS example_offset
FROM diagnoses
WHERE rule_id IS NULL AND signature IS NOT NULL
GROUP BY signature
QUALIFY place <= 100
