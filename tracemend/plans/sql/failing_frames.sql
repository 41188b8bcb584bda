-- uses: constants, archived_texts, texts
SELECT frame.file AS file, frame.line_no::INT AS line_no, frame.routine AS routine,
    count(DISTINCT request_offset) AS requests, count(*) FILTER (is_last) AS innermost,
    count(DISTINCT account_id) AS accounts
FROM (
    SELECT *, number = max(number) OVER (PARTITION BY request_offset) AS is_last
    FROM (
        SELECT request_offset, account_id, generate_subscripts(lines, 1) AS number, regexp_extract(
            trim(unnest(lines), spaces),
            '^File "([^"]+)", line ([0-9]{1,9}), in (.+)$',
            ['file', 'line_no', 'routine']) AS frame
        FROM (SELECT *, string_split(text, chr(10)) AS lines FROM texts)
    )
    WHERE frame.file <> ''
)
GROUP BY 1, 2, 3
