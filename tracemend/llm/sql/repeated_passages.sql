WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS document, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT document, doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM split
), passages AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY document ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    ) AS passage
    FROM placed
), starts AS (
    SELECT document, place, word,
           place + 49 <= n_words AND doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY passage)
               AS repeats
    FROM passages
), judged AS (
    SELECT document, place, word, bool_or(repeats) OVER (
        PARTITION BY document ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW
    ) AS removed
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM (SELECT document, doc_id FROM split) LEFT JOIN judged USING (document)
GROUP BY document, doc_id
