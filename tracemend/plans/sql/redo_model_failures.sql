-- uses: constants, archived_texts, texts, builtin_rules, hits, diagnoses, stand_in
SELECT request_id, fix_source, fix, rule_id IS NULL AND n % 5 = 0 AS model_failed
FROM resolved SEMI JOIN (
    SELECT request_id FROM model_calls GROUP BY request_id HAVING count(failure) = count(*)
) USING (request_id)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY request_offset) = 1
