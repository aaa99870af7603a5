SELECT site, day, c_session, count(*) AS user_agents
FROM (SELECT DISTINCT site, day, c_session, user_agent FROM candidate_requests)
GROUP BY ALL
HAVING user_agents > 9
