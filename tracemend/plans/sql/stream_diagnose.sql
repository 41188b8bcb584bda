-- uses: constants, message_texts, texts, builtin_rules, hits, diagnoses
SELECT request_id, error_type, fix FROM diagnoses
