SELECT day, c_session, count(*) AS user_agents,
       list(first_seen ORDER BY first_seen)[10] AS flagged_unixtime
FROM (
    SELECT day, c_session, user_agent, min(unixtime) AS first_seen
    FROM candidate_requests
    WHERE site = 'BC'
    GROUP BY ALL
)
GROUP BY day, c_session
HAVING user_agents > 9
