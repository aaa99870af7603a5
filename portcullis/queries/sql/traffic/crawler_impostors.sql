WITH verified AS (
    SELECT * FROM main_requests WHERE bot_verified
), crawlers AS (
    SELECT user_agent, bot_name AS claimed_bot
    FROM verified
    GROUP BY user_agent, bot_name
    QUALIFY row_number() OVER (PARTITION BY user_agent ORDER BY count(bot_name) DESC, bot_name) = 1
)
SELECT user_agent, client_ip, claimed_bot, count(*) AS num_requests,
       count(*) FILTER (action = 'ALLOW') AS num_allowed
FROM main_requests JOIN crawlers USING (user_agent) ANTI JOIN verified USING (client_ip)
WHERE NOT bot_verified AND client_ip IS NOT NULL
GROUP BY ALL
