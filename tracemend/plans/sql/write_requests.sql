-- uses: archived_texts
SELECT request_id, error, sent_at FROM inputs
