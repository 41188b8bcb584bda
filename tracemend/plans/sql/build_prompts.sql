-- uses: constants, archived_texts, texts, builtin_rules, hits, diagnoses
SELECT request_offset,
    'Instruct: You are a terminal error assistant. A user got this error: "' || excerpt
        || '". Respond with ONE concise fix: a shell command or a short explanation under 20 words.'
        || ' Output:' AS prompt
FROM diagnoses
WHERE rule_id IS NULL
