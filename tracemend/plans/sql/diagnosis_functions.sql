-- uses: constants, capture_texts, texts, builtin_rules, hits, diagnoses
SELECT capture_id, error_type, fix FROM diagnoses
