-- The captured outputs, stripped as they are sent, as texts to diagnose.
inputs AS (SELECT capture_id, trim(coalesce(content, ''), spaces) AS text FROM captures, constants)
