-- uses: constants, calls, answer_cache
SELECT * FROM answer_cache
