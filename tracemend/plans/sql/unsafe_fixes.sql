-- uses: constants, archived_texts, texts, builtin_rules, hits, diagnoses
SELECT request_offset, rule_id, pasted, fix
FROM (
    SELECT *, if(rule_id IN ('R01', 'R02'), split_part(captured, '.', 1), captured) AS pasted
    FROM (SELECT *, regexp_extract(text, regex || '()', 1) AS captured FROM diagnoses)
    WHERE rule_id IN ('R01', 'R02', 'R09', 'R16', 'R20')
)
WHERE pasted = '' OR starts_with(pasted, '-') OR regexp_matches(pasted, '[^A-Za-z0-9_./@-]')
