-- The diagnoses after the stand-in model, whose answer depends on the length of the prompt.
resolved AS (
    SELECT
        * EXCLUDE (fix),
        CASE WHEN rule_id IS NOT NULL THEN 'rule' WHEN n % 5 > 1 THEN 'llm' ELSE 'default' END
            AS fix_source,
        CASE WHEN rule_id IS NULL AND n % 5 > 1 THEN '[LLM] hint ' || n ELSE fix END AS fix
    FROM (SELECT *, 165 + length(excerpt) AS n FROM diagnoses)
)
