-- uses: constants, archived_texts, texts, live_rules, hits, diagnoses
SELECT rule_id, sum(n)::BIGINT AS labeled, first(cause ORDER BY n DESC, cause) AS top_cause,
    max(n) / sum(n) AS agreement
FROM (
    SELECT rule_id, cause, count(*) AS n
    FROM diagnoses JOIN (
        SELECT request_id, first(cause ORDER BY labeled_at DESC, cause) AS cause
        FROM triage_labels
        GROUP BY request_id
    ) USING (request_id)
    WHERE rule_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY rule_id
