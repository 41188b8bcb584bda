-- The captured outputs, as they stand, as texts to diagnose.
inputs AS (SELECT capture_id, coalesce(content, '') AS text FROM captures)
