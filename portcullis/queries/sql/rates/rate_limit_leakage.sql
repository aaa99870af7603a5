WITH buckets AS (
    SELECT client_ip, time_window, count(*) AS num_requests,
           count(*) FILTER (action = 'BLOCK') AS num_blocked,
           count(*) FILTER (action = 'ALLOW') AS num_allowed,
           min(unixtime) FILTER (action = 'BLOCK') - min(unixtime) AS ms_to_block
    FROM metered_requests
    GROUP BY ALL
)
SELECT client_ip, time_window, rate_limit, num_requests, num_blocked,
       greatest(num_allowed - rate_limit, 0) AS leaked, ms_to_block
FROM buckets
JOIN rule_versions ON rule_id = 'rate-limit' AND epoch_us(valid_from) <= epoch_us(time_window)
QUALIFY num_requests > rate_limit AND row_number() OVER (
    PARTITION BY client_ip, time_window ORDER BY valid_from DESC, version_id DESC
) = 1
