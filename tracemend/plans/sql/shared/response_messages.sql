-- The response messages, decoded.
response_objects AS (
    SELECT *, CASE
        WHEN encode(raw) = value AND json_valid(raw) AND regexp_matches(raw, '^\s*\{') THEN raw
    END AS body
    FROM (SELECT *, decode(value, 'replace') AS raw FROM response_topic)
),
response_messages AS (
    SELECT
        response_offset,
        body IS NOT NULL AS readable,
        json_extract_string(body, '$.request_id') AS request_id,
        coalesce(json_extract_string(body, '$.error_type'), 'Unknown') AS error_type,
        json_extract_string(body, '$.fix') AS fix,
        make_timestamp(epoch_us(broker_time)) AS received_at
    FROM response_objects
)
