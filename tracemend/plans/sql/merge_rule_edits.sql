-- uses: archived_texts, judged_edits, edited_rules, hits
SELECT edited_rules.*, coalesce(won, 0) AS wins
FROM edited_rules
LEFT JOIN (
    SELECT rule_id, count(*) AS won FROM inputs JOIN matched USING (text) WHERE place = 1 GROUP BY rule_id
) USING (rule_id)
