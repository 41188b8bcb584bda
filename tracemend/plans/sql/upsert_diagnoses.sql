-- uses: constants, archived_texts, texts, builtin_rules, hits, diagnoses
SELECT request_id, request_offset, error_type, fix,
    count(*) OVER (PARTITION BY request_id) AS deliveries
FROM diagnoses
WHERE request_id IS NOT NULL
QUALIFY request_offset = max(request_offset) OVER (PARTITION BY request_id)
