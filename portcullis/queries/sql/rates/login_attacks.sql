WITH attempts AS (
    SELECT *, count(*) OVER (PARTITION BY site, client_ip, time_window) AS rate
    FROM logged_requests
    WHERE uri = '/account/login' AND method = 'POST'
        AND client_ip IS NOT NULL AND unixtime IS NOT NULL
)
SELECT site, client_ip, date_trunc('hour', time_window) AS hour_start, count(*) AS num_attempts,
       count(*) FILTER (action = 'ALLOW') AS num_allowed, max(rate) AS peak_rate
FROM attempts
GROUP BY ALL
HAVING num_attempts > 20
