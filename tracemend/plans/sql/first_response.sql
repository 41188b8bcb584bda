SELECT request_id, response_offset, coalesce(error_type, 'Unknown') AS error_type, fix,
    make_timestamp(epoch_us(received_at)) AS received_at
FROM responses
WHERE request_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY responses.received_at, response_offset) = 1
