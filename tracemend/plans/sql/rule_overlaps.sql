-- uses: archived_texts, live_rules, hits
SELECT winner.rule_id AS winner_id, other.rule_id AS shadowed_id, count(*) AS requests,
    min(request_offset) AS example_offset
FROM inputs JOIN matched winner USING (text) JOIN matched other USING (text)
WHERE winner.place = 1 AND other.place > 1
GROUP BY ALL
