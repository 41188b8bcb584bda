SELECT request_offset, replace(substr(coalesce(error, ''), 1, 120), chr(10), ' ') AS preview
FROM requests
