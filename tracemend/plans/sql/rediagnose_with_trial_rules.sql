-- uses: archived_texts, live_and_trial_rules, hits
SELECT request_offset, old_rule_id, rule_id AS new_rule_id, fix AS new_fix
FROM inputs
JOIN hits USING (text)
LEFT JOIN (
    SELECT text, arg_min(rule_id, place) AS old_rule_id FROM matched WHERE stage = 'live' GROUP BY text
) USING (text)
WHERE place = 1 AND stage = 'trial'
