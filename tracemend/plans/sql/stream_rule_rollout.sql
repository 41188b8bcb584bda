-- uses: constants, message_texts, texts, live_and_trial_rules, hits
SELECT request_offset, rule_version, rule_id, coalesce(fix, default_fix) AS fix
FROM (SELECT *, if(broker_time < TIMESTAMP '2025-03-18', 1, 2) AS rule_version FROM texts) messages
LEFT JOIN hits ON hits.text = messages.text AND (stage = 'live' OR rule_version = 2)
QUALIFY row_number() OVER (PARTITION BY request_offset ORDER BY place) = 1
