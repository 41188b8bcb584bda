-- uses: response_messages
SELECT request_id, response_offset, error_type, fix
FROM response_messages
WHERE request_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY response_offset) = 1
