-- uses: constants, archived_texts, texts, live_rules, hits, diagnoses
SELECT request_offset, rule_id, fix FROM diagnoses
