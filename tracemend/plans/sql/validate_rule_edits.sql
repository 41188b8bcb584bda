-- uses: archived_texts, judged_edits
WITH puts AS MATERIALIZED (
    SELECT edit_id, '(?i)' || pattern AS regex FROM judged_edits WHERE verdict = 'ok' AND edit_kind = 'put'
)
SELECT edit_id, verdict, if(regex IS NULL, NULL, coalesce(found, 0)) AS matches
FROM judged_edits
LEFT JOIN puts USING (edit_id)
LEFT JOIN (
    SELECT edit_id, count(*) AS found FROM inputs, puts WHERE regexp_matches(text, regex) GROUP BY edit_id
) USING (edit_id)
