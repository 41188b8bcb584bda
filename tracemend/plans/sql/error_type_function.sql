-- uses: constants, archived_texts, texts
SELECT request_offset, error_type FROM texts
