-- uses: constants, archived_texts, texts, builtin_rules, hits, diagnoses
SELECT request_offset, fix FROM diagnoses
