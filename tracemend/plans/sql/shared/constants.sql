-- White space, the names that count as an error type, and the fix of last resort.
constants AS (
    SELECT
        array_to_string(list_transform(
            range(9, 14) || range(28, 33) || [133, 160, 5760] || range(8192, 8203)
                || [8232, 8233, 8239, 8287, 12288],
            lambda code: chr(code::INT)), '') AS spaces,
        '[A-Za-z]+Error|[A-Za-z]+Exception|EADDRINUSE|ENOENT|EACCES' AS type_pattern,
        'No known fix found. Try searching the exact error message on Stack Overflow or the '
            || 'project''s GitHub issues.' AS default_fix
)
