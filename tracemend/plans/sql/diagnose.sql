-- uses: constants, archived_texts, texts, builtin_rules, hits, diagnoses
SELECT request_offset, request_id, error_type, rule_id,
    CASE WHEN rule_id IS NULL THEN 'default' ELSE 'rule' END AS fix_source, fix
FROM diagnoses
