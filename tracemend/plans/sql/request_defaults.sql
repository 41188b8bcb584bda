-- uses: message_texts
SELECT request_offset, coalesce(request_id, 'unknown') AS request_id, text AS error FROM inputs
