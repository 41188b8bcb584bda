-- uses: constants, archived_texts, texts, builtin_rules, hits, diagnoses
SELECT rule_id, fix, count(*) AS requests FROM diagnoses WHERE rule_id IS NOT NULL GROUP BY ALL
