-- uses: response_messages
SELECT response_offset, request_id, error_type, fix
FROM response_messages
WHERE readable AND received_at >= TIMESTAMP '2025-03-18'
