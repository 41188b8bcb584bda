-- uses: constants, archived_texts, texts, builtin_rules, hits, diagnoses, stand_in
SELECT request_offset, fix_source, fix FROM resolved
