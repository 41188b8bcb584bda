-- uses: constants, archived_texts, texts
SELECT
    host,
    (row_number() OVER (PARTITION BY host ORDER BY requests DESC, error_type))::INT AS place,
    error_type,
    requests,
    (requests / sum(requests) OVER (PARTITION BY host))
        / (sum(requests) OVER (PARTITION BY error_type) / sum(requests) OVER ()) AS lift
FROM (SELECT host, error_type, count(*) AS requests FROM texts WHERE host IS NOT NULL GROUP BY ALL)
QUALIFY place <= 3
