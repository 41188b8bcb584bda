-- The rule table after the last sound edit of each rule, and its live rules.
deciding_edits AS (
    SELECT * FROM judged_edits
    WHERE verdict = 'ok'
    QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY edited_at DESC, edit_id DESC) = 1
),
edited_rules AS MATERIALIZED (
    SELECT rule_id, priority, pattern, template, stage, NULL::BIGINT AS edit_id
    FROM fix_rules ANTI JOIN deciding_edits USING (rule_id)
    UNION ALL
    SELECT rule_id, priority, pattern, template, 'live', edit_id
    FROM deciding_edits
    WHERE edit_kind = 'put'
),
rules AS (SELECT * FROM edited_rules WHERE stage = 'live')
