SELECT site, request_id, day, unixtime, client_ip, uri,
       count(*) OVER (PARTITION BY site, request_id) AS copies
FROM logged_requests
QUALIFY row_number() OVER (PARTITION BY site, request_id ORDER BY day) = 1
