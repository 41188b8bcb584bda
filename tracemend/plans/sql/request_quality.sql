-- uses: constants, archived_texts, texts
SELECT
    host,
    count(*) AS requests,
    count(*) FILTER (request_id IS NULL) AS missing_id,
    count(*) FILTER (NOT regexp_full_match(
        request_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')) AS malformed_id,
    count(request_id) FILTER (delivery > 1) AS repeated_id,
    count(*) FILTER (trim(text, spaces) = '') AS blank_error,
    count(*) FILTER (sent_at IS NULL) AS missing_time
FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY request_offset) AS delivery FROM texts
)
GROUP BY host
