-- The label and split of every agent.
SELECT user_agent,
       coalesce(first(bot_category ORDER BY uses DESC, bot_category), 'none') AS label,
       if(min(least_id) % 5 = 0, 'test', 'train') AS split
FROM (
    SELECT user_agent, bot_category, count(bot_category) AS uses, min(request_id) AS least_id
    FROM main_requests
    WHERE user_agent IS NOT NULL
    GROUP BY ALL
)
GROUP BY user_agent
