-- Each timed request with the first response to its id that did not come before it, if any.
replies AS (
    SELECT
        q.request_offset, q.request_id, q.host, make_timestamp(epoch_us(q.sent_at)) AS sent_at,
        r.response_offset, coalesce(r.error_type, 'Unknown') AS error_type, r.fix,
        epoch_us(r.received_at) - epoch_us(q.sent_at) AS wait_us
    FROM requests q
    LEFT JOIN responses r ON r.request_id = q.request_id AND r.received_at >= q.sent_at
    WHERE q.request_id IS NOT NULL AND q.sent_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY q.request_offset ORDER BY r.received_at, r.response_offset) = 1
)
