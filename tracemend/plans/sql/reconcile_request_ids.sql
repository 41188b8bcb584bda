SELECT request_id, coalesce(q.n, 0) AS requests, coalesce(r.n, 0) AS responses,
    coalesce(q.texts, 0) AS distinct_errors, coalesce(r.texts, 0) AS distinct_fixes
FROM (SELECT request_id, count(*) AS n, count(DISTINCT error) AS texts FROM requests GROUP BY 1) q
FULL JOIN (SELECT request_id, count(*) AS n, count(DISTINCT fix) AS texts FROM responses GROUP BY 1) r
    USING (request_id)
WHERE request_id IS NOT NULL AND (coalesce(q.n, 0) <> 1 OR coalesce(r.n, 0) <> 1)
