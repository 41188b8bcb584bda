-- uses: constants, archived_texts, texts
SELECT array_to_string(steps, ' > ') AS chain, steps[1] AS reported_type, steps[-1] AS last_type,
    len(steps)::INT AS depth, count(*) AS requests
FROM (
    SELECT list_filter(names, lambda name, place: place = 1 OR name <> names[place - 1]) AS steps
    FROM (SELECT regexp_extract_all(text, type_pattern) AS names FROM texts)
)
WHERE len(steps) >= 2
GROUP BY steps
