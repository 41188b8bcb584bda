-- uses: archived_texts, live_rules, hits
SELECT rule_id, count(place) AS matches, count(*) FILTER (place = 1) AS wins,
    count(DISTINCT account_id) FILTER (place = 1) AS accounts,
    max(sent_at) FILTER (place = 1) AS last_win_at
FROM rules LEFT JOIN (SELECT * FROM inputs JOIN matched USING (text)) USING (rule_id)
GROUP BY rule_id
