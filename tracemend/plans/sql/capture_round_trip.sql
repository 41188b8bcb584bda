-- uses: constants, sent_texts, texts, builtin_rules, hits, diagnoses
SELECT capture_id, if(text = '', 'no_input', 'answered') AS status,
    if(text = '', NULL, error_type) AS error_type, if(text = '', NULL, fix) AS fix
FROM diagnoses
