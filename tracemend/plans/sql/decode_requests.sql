-- uses: message_texts
SELECT request_offset, readable, request_id, error,
    CASE WHEN seconds >= -62135596800 AND seconds < 253402300800
        THEN make_timestamp((seconds * 1000000)::BIGINT) END AS event_time
FROM (SELECT *, try_cast(stamp AS DECIMAL(24, 6)) AS seconds FROM inputs)
