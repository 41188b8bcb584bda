-- uses: constants, archived_texts, texts, builtin_rules, hits, diagnoses
SELECT request_offset, fix, rule_id IS NULL AS model_failed FROM diagnoses
