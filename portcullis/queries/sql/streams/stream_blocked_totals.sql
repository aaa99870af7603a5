SELECT day, client_ip, country, terminating_rule, count(DISTINCT request_id) AS num_requests,
       min(unixtime) AS first_unixtime, max(unixtime) AS last_unixtime
FROM main_requests
WHERE action = 'BLOCK'
GROUP BY ALL
