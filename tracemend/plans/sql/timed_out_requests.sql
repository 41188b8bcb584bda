-- uses: replies
SELECT request_offset, request_id, sent_at, CASE
    WHEN wait_us IS NOT NULL THEN 'late'
    WHEN request_id IN (SELECT request_id FROM responses) THEN 'early'
    ELSE 'lost'
END AS reason
FROM replies
WHERE wait_us IS NULL OR wait_us > 30000000
