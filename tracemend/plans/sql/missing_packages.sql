-- uses: constants, archived_texts, texts, builtin_rules, hits, diagnoses
SELECT kind, trim(if(kind = 'pip', split_part(captured, '.', 1), captured), spaces) AS package,
    count(*) AS requests, count(DISTINCT account_id) AS accounts, count(DISTINCT host) AS hosts
FROM (SELECT *, regexp_extract(text, regex || '()', 1) AS captured FROM diagnoses)
JOIN (VALUES ('R01', 'pip'), ('R02', 'pip'), ('R16', 'npm'), ('R20', 'command')) kinds (rule_id, kind)
    USING (rule_id)
WHERE package <> ''
GROUP BY ALL
