SELECT client_ip, count(*) AS num_requests, count(*) FILTER (action = 'BLOCK') AS num_blocked,
       count(DISTINCT day) AS days_seen, min(unixtime) AS first_unixtime,
       max(unixtime) AS last_unixtime,
       last(country ORDER BY unixtime, request_id, day)
           FILTER (country IS NOT NULL AND unixtime IS NOT NULL) AS last_country
FROM main_requests
WHERE client_ip IS NOT NULL
GROUP BY ALL
