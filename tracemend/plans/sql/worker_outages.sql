SELECT make_timestamp(begins) AS silent_from, make_timestamp(ends) AS silent_until,
    count(*) AS requests, count(DISTINCT account_id) AS accounts
FROM (
    SELECT epoch_us(received_at) AS begins, epoch_us(lead(received_at) OVER (ORDER BY received_at)) AS ends
    FROM responses
)
JOIN requests ON epoch_us(sent_at) > begins AND epoch_us(sent_at) < ends
WHERE ends - begins > 300000000
GROUP BY begins, ends
HAVING count(*) >= 3
