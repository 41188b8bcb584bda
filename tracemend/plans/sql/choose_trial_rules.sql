-- uses: archived_texts, live_and_trial_rules, hits
WITH RECURSIVE
misses AS (SELECT * FROM inputs ANTI JOIN (SELECT * FROM matched WHERE stage = 'live') USING (text)),
covers AS MATERIALIZED (
    SELECT rule_id, list(rule_id) OVER (PARTITION BY request_offset) AS rule_ids
    FROM misses JOIN matched USING (text)
),
picks AS (
    SELECT 0 AS pick, '' AS rule_id, 0::BIGINT AS gained, count(*) AS remaining, []::TEXT[] AS picked
    FROM misses
    UNION ALL (
        SELECT pick + 1, covers.rule_id, count(*), remaining - count(*), picked || [covers.rule_id]
        FROM picks, covers
        WHERE NOT list_has_any(rule_ids, picked)
        GROUP BY pick, covers.rule_id, remaining, picked
        ORDER BY count(*) DESC, covers.rule_id
        LIMIT 1
    )
)
SELECT pick, rule_id, gained, remaining FROM picks WHERE pick > 0
