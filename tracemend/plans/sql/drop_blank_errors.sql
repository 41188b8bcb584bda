-- uses: constants, sent_texts
SELECT capture_id, text AS error FROM inputs WHERE text <> ''
