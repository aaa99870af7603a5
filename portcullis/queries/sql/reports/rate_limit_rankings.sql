-- The four rate-limit results of the logs alone, and again with the new requests merged in.
WITH requests AS (
    SELECT *, unnest([false, true]) AS merged FROM logged_requests
    UNION ALL
    SELECT *, true FROM new_requests
), blocked AS (
    SELECT * FROM requests WHERE action = 'BLOCK' AND terminating_rule = 'rate-limit'
), unlisted AS (
    SELECT * FROM requests WHERE terminating_rule IN ('Default_Action', 'rate-limit')
), counts AS (
    SELECT merged, site, day, 'ips-blocked-by-rate-limit' AS result,
           client_ip, country, terminating_rule, count(*) AS num_requests
    FROM blocked GROUP BY ALL
    UNION ALL BY NAME
    SELECT merged, site, day, 'user-agents-blocked-by-rate-limit' AS result,
           bot_name, bot_category, user_agent, terminating_rule, count(*) AS num_requests
    FROM blocked GROUP BY ALL
    UNION ALL BY NAME
    SELECT merged, site, day, 'fastest-ips-not-black-or-whitelisted' AS result,
           client_ip, country, time_window, count(*) AS num_requests
    FROM unlisted GROUP BY ALL HAVING num_requests > 400
    UNION ALL BY NAME
    SELECT merged, site, day, 'fastest-bot-user-agents-not-black-or-whitelisted' AS result,
           bot_name, bot_category, user_agent, time_window, count(*) AS num_requests
    FROM unlisted WHERE signal_nobrowser AND user_agent <> 'ios-de-1.0.0'
    GROUP BY ALL HAVING num_requests > 50
)
SELECT merged, site, day, result, client_ip, country, bot_name, bot_category, user_agent,
       terminating_rule, time_window, num_requests
FROM counts
QUALIFY row_number() OVER (
    PARTITION BY merged, site, day, result
    ORDER BY num_requests DESC, client_ip, country, bot_name, bot_category, user_agent, time_window
) <= 1000
