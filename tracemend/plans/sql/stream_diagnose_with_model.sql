-- uses: constants, message_texts, texts, builtin_rules, hits, diagnoses, stand_in
SELECT request_id, error_type, fix FROM resolved
