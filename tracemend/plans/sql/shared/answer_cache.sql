-- The latest usable answer for each excerpt.
answer_cache AS (
    SELECT
        trim(replace(substr(coalesce(error, ''), 1, 600), chr(10), ' '), spaces) AS excerpt,
        call_id,
        answer
    FROM constants, calls JOIN (
        SELECT * FROM requests
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY request_offset) = 1
    ) USING (request_id)
    WHERE answer IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY excerpt ORDER BY started_at DESC, call_id DESC) = 1
)
