-- uses: constants, archived_texts, texts, builtin_rules, hits, diagnoses
SELECT coalesce(told.error_type, 'Unknown') AS old_type, coalesce(rule_id, 'none') AS rule_id,
    count(*) AS requests, count(*) FILTER (starts_with(told.fix, '[LLM] ')) AS from_model
FROM diagnoses JOIN (
    SELECT * FROM responses
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, response_offset) = 1
) told USING (request_id)
GROUP BY 1, 2
