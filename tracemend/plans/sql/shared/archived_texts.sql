-- The archived requests as texts to diagnose.
inputs AS (
    SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at), coalesce(error, '') AS text
    FROM requests
)
