-- uses: constants, archived_texts, texts, live_rules, hits
SELECT request_offset, rule_id, coalesce(fix, default_fix) AS fix
FROM texts LEFT JOIN hits ON hits.text = texts.text AND epoch_us(added_at) <= epoch_us(sent_at)
WHERE sent_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_offset ORDER BY place) = 1
