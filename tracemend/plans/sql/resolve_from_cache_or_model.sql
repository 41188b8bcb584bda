-- uses: constants, message_texts, texts, builtin_rules, hits, diagnoses, stand_in, calls, answer_cache
SELECT
    request_offset,
    CASE WHEN rule_id IS NULL AND answer IS NOT NULL THEN 'cache' ELSE fix_source END AS fix_source,
    CASE WHEN rule_id IS NULL AND answer IS NOT NULL THEN '[LLM] ' || answer ELSE fix END AS fix
FROM resolved LEFT JOIN answer_cache USING (excerpt)
