-- uses: constants, archived_texts, texts, builtin_rules, hits, diagnoses
SELECT
    error_type,
    count(*) AS misses,
    count(*) FILTER (length(text) > 600) AS truncated,
    sum(greatest(length(text) - 600, 0))::BIGINT AS characters_cut,
    count(*) FILTER (error_type <> coalesce(
        nullif(regexp_extract(substr(text, 1, 600), type_pattern), ''), 'UnknownError')) AS type_hidden
FROM diagnoses
WHERE rule_id IS NULL
GROUP BY error_type
