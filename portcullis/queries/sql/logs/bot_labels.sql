SELECT day, bot_verified, bot_category, bot_name, signal_automatedbrowser, signal_nobrowser,
       signal_botdatacenter, count(*) AS num_requests,
       count(*) FILTER (action = 'BLOCK') AS num_blocked
FROM main_requests
GROUP BY ALL
