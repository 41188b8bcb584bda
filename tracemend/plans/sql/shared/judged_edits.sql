-- Each edit with its verdict. Groups are counted once escapes and classes are taken out.
judged_edits AS (
    SELECT *, CASE
        WHEN coalesce(edit_kind, '') NOT IN ('put', 'drop') THEN 'bad_kind'
        WHEN rule_id IS NULL THEN 'no_id'
        WHEN edit_kind = 'drop' THEN 'ok'
        WHEN priority IS NULL OR coalesce(pattern, '') = '' OR coalesce(template, '') = ''
            THEN 'incomplete'
        WHEN try(regexp_matches('', pattern)) IS NULL THEN 'bad_pattern'
        WHEN list_max(regexp_extract_all(template, '\{([1-9])(:root)?\}', 1))::INT
            > len(regexp_extract_all(
                regexp_replace(pattern, '\\.|\[[^\]]*\]|\(\?', '', 'g'), '\('))
            THEN 'bad_group'
        ELSE 'ok'
    END AS verdict
    FROM rule_edits
)
