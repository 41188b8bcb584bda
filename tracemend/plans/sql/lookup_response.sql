SELECT response_offset, request_id, coalesce(error_type, 'Unknown') AS error_type, fix,
    make_timestamp(epoch_us(received_at)) AS received_at
FROM responses SEMI JOIN triage_labels USING (request_id)
