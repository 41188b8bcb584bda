-- uses: constants, message_texts, texts, builtin_rules, hits, diagnoses
SELECT request_offset, coalesce(request_id, 'unknown') AS request_id,
    replace(substr(text, 1, 120), chr(10), ' ') AS preview, fix
FROM diagnoses
