-- uses: constants, archived_texts, texts, live_rules, hits, diagnoses
WITH RECURSIVE
kinds AS MATERIALIZED (
    SELECT signature, count(*) AS requests, regexp_split_to_array(signature, ' +') AS words
    FROM diagnoses
    WHERE rule_id IS NULL AND signature IS NOT NULL
    GROUP BY signature
),
links AS MATERIALIZED (
    SELECT a.signature AS one, b.signature AS other
    FROM kinds a JOIN kinds b ON len(a.words) = len(b.words)
    WHERE len(a.words) >= 5
        AND len(list_filter(a.words, lambda word, place: word <> b.words[place])) <= 1
),
reached AS (
    SELECT signature, signature AS origin
    FROM kinds
    WHERE NOT EXISTS (SELECT * FROM links WHERE one = signature AND other < signature)
    UNION
    SELECT other, origin FROM reached JOIN links ON one = signature
)
SELECT signature, family, (sum(requests) OVER (PARTITION BY family))::BIGINT AS family_requests
FROM kinds JOIN (SELECT signature, min(origin) AS family FROM reached GROUP BY ALL) USING (signature)
