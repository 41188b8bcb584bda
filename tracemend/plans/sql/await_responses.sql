-- uses: message_texts, response_messages
SELECT request_offset, q.request_id, if(response_offset IS NULL, 'timed_out', 'answered') AS status,
    error_type, fix, epoch_us(received_at) - epoch_us(broker_time) AS wait_us
FROM inputs q
LEFT JOIN response_messages r ON r.request_id = q.request_id
    AND received_at BETWEEN broker_time AND broker_time + INTERVAL 30 SECOND
WHERE q.request_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_offset ORDER BY received_at, response_offset) = 1
