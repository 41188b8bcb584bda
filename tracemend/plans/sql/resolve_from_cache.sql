-- uses: constants, message_texts, texts, builtin_rules, hits, diagnoses, calls, answer_cache
SELECT
    request_offset,
    CASE WHEN rule_id IS NOT NULL THEN 'rule' WHEN answer IS NOT NULL THEN 'cache' ELSE 'default' END
        AS fix_source,
    CASE WHEN rule_id IS NULL AND answer IS NOT NULL THEN '[LLM] ' || answer ELSE fix END AS fix
FROM diagnoses LEFT JOIN answer_cache USING (excerpt)
