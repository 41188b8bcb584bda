-- uses: constants, archived_texts, texts, live_rules, hits, diagnoses
SELECT rule_id, context, count(*) AS requests, min(request_offset) AS example_offset
FROM (
    SELECT *, regexp_extract(substr(text, 1, strpos(text, found) - 1), '[A-Za-z]*$') || found
        || regexp_extract(substr(text, strpos(text, found) + length(found)), '^[A-Za-z]*') AS context
    FROM (SELECT *, regexp_extract(text, regex) AS found FROM diagnoses WHERE rule_id IS NOT NULL)
)
WHERE context <> found
GROUP BY ALL
