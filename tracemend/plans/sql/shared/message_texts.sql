-- The request messages, decoded, as texts to diagnose.
request_objects AS (
    SELECT *, CASE
        WHEN encode(raw) = value AND json_valid(raw) AND regexp_matches(raw, '^\s*\{') THEN raw
    END AS body
    FROM (SELECT *, decode(value, 'replace') AS raw FROM request_topic)
),
inputs AS (
    SELECT
        request_offset,
        make_timestamp(epoch_us(broker_time)) AS broker_time,
        body IS NOT NULL AS readable,
        json_extract_string(body, '$.request_id') AS request_id,
        json_extract_string(body, '$.error') AS error,
        json_extract_string(body, '$.timestamp') AS stamp,
        coalesce(json_extract_string(body, '$.error'), '') AS text
    FROM request_objects
)
