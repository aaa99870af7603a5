SELECT date_trunc('hour', "timestamp") AS hour_start,
       CASE WHEN scraper THEN 'scraper' WHEN bot_verified THEN 'verified_bot'
            WHEN signal_nobrowser THEN 'declared_bot' ELSE 'other' END AS traffic_class,
       count(*) AS num_requests,
       count(*) FILTER (action = 'BLOCK') AS num_blocked,
       count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS share
FROM tagged_requests
WHERE site = 'BC'
GROUP BY hour_start, traffic_class
