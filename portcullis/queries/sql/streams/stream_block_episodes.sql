WITH gaps AS (
    SELECT client_ip, unixtime,
           unixtime - lag(unixtime) OVER (PARTITION BY client_ip ORDER BY unixtime) AS gap
    FROM metered_requests
    WHERE action = 'BLOCK' AND terminating_rule = 'rate-limit'
), episodes AS (
    SELECT *, count(*) FILTER (gap > 300000) OVER (PARTITION BY client_ip ORDER BY unixtime)
        AS episode
    FROM gaps
)
SELECT client_ip, min(unixtime) AS start_unixtime, max(unixtime) AS end_unixtime,
       count(*) AS num_blocked
FROM episodes
GROUP BY client_ip, episode
