-- uses: constants, archived_texts, texts
SELECT request_id, trim(text, spaces) AS error, sent_at
FROM texts ANTI JOIN responses USING (request_id)
WHERE request_id IS NOT NULL AND trim(text, spaces) <> ''
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY request_offset) = 1
