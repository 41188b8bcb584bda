-- Every rule that matches each distinct text, with its rank there and its filled template.
matched AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY text ORDER BY priority, rule_id) AS place
    FROM (SELECT DISTINCT text FROM inputs),
        (SELECT *, '(?i)' || replace(pattern, '\d', '\p{Nd}') AS regex FROM rules)
    WHERE regexp_matches(text, regex)
),
template_pieces AS (
    SELECT text, rule_id, regex, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS number
    FROM (
        SELECT *, regexp_extract_all(template, '\{[1-9](?::root)?\}|[^{]+|\{') AS pieces FROM matched
    )
),
filled_templates AS (
    SELECT text, rule_id, string_agg(
        CASE
            WHEN captured IS NULL THEN piece
            WHEN piece LIKE '%:root}' THEN split_part(captured, '.', 1)
            ELSE captured
        END, '' ORDER BY number) AS fix
    FROM (
        SELECT *, CASE WHEN regexp_full_match(piece, '\{[1-9](:root)?\}') THEN regexp_replace(
            text, '^(?s:.*?)(?:' || regex || ')(?s:.*)', chr(92) || piece[2]) END AS captured
        FROM template_pieces
    )
    GROUP BY text, rule_id
),
hits AS (
    SELECT matched.*, coalesce(fix, '') AS fix
    FROM matched LEFT JOIN filled_templates USING (text, rule_id)
)
