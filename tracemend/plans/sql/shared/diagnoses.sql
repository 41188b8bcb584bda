-- The texts with the first rule that matches each.
diagnoses AS (
    SELECT texts.*, rule_id, regex, coalesce(fix, default_fix) AS fix
    FROM texts LEFT JOIN (SELECT * FROM hits WHERE place = 1) USING (text)
)
