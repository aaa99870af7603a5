SELECT client_ip, country, time_window, count(*) AS num_requests
FROM main_requests
WHERE unixtime IS NOT NULL AND terminating_rule IN ('Default_Action', 'rate-limit')
GROUP BY ALL
HAVING num_requests > 400
