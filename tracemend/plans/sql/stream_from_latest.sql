-- uses: constants, message_texts, texts, builtin_rules, hits, diagnoses
SELECT request_offset, request_id, error_type, fix
FROM diagnoses
WHERE broker_time >= TIMESTAMP '2025-03-18'
