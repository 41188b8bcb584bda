-- uses: replies
SELECT request_offset, request_id, response_offset, error_type, fix, wait_us
FROM replies
WHERE wait_us <= 30000000
