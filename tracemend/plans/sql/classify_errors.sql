-- uses: constants, archived_texts, texts
SELECT error_type, count(*) AS requests, count(DISTINCT account_id) AS accounts,
    min(sent_at) AS first_seen, max(sent_at) AS last_seen
FROM texts
GROUP BY error_type
