-- The distinct model calls with their usable answer, if any.
calls AS (
    SELECT DISTINCT
        model_calls.*,
        CASE WHEN failure IS NULL THEN nullif(trim(choices[1].text, spaces), '') END AS answer
    FROM model_calls, constants
)
