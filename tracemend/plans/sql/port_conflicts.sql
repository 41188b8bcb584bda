-- uses: archived_texts
SELECT host, regexp_extract(text, '(?i)EADDRINUSE.*:(\p{Nd}+)', 1) AS port, count(*) AS requests,
    count(DISTINCT account_id) AS accounts, count(DISTINCT sent_at::DATE) AS days
FROM inputs
WHERE host IS NOT NULL AND port <> ''
GROUP BY ALL
