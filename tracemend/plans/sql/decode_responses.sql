-- uses: response_messages
SELECT * FROM response_messages
