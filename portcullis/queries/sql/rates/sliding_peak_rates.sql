WITH rates AS (
    SELECT client_ip, event_date, unixtime,
           count(*) OVER (PARTITION BY client_ip ORDER BY unixtime RANGE 299999 PRECEDING) AS rate,
           count(*) OVER (PARTITION BY client_ip, time_window) AS bucket_rate
    FROM metered_requests
)
SELECT client_ip, event_date, max(rate) AS peak_rate,
       first(unixtime ORDER BY rate DESC, unixtime) AS peak_unixtime,
       max(bucket_rate) AS bucket_peak
FROM rates
GROUP BY ALL
HAVING peak_rate > 400
