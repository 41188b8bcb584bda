-- uses: constants, calls
SELECT call_id, request_id, if(answer IS NULL, 'default', 'llm') AS fix_source,
    coalesce('[LLM] ' || answer, default_fix) AS fix
FROM calls, constants
