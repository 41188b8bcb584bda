-- The inputs with what can be said of a text without any rule.
texts AS (
    SELECT
        *,
        coalesce(nullif(regexp_extract(text, type_pattern), ''), 'UnknownError') AS error_type,
        trim(replace(substr(text, 1, 600), chr(10), ' '), spaces) AS excerpt,
        regexp_replace(trim(list_filter(
            string_split(text, chr(10)),
            lambda line: NOT contains(spaces, substr(line, 1, 1))
        )[-1], spaces), '[0-9]+', '#', 'g') AS signature
    FROM inputs, constants
)
