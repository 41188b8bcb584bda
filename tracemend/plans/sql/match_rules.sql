-- uses: constants, archived_texts, texts, builtin_rules, hits, diagnoses
SELECT
    request_offset,
    rule_id,
    strpos(text, regexp_extract(text, regex))::INT AS match_start,
    regexp_extract(text, regex) AS matched_text,
    [regexp_extract(text, regex || '()()', 1), regexp_extract(text, regex || '()()', 2)]
        [1:len(regexp_extract_all(regex, '\([^?]'))] AS captures
FROM diagnoses
WHERE rule_id IS NOT NULL
