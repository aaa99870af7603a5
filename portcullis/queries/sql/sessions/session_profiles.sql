SELECT c_session, count(*) AS num_requests, count(DISTINCT [client_ip]) AS ips,
       count(DISTINCT [user_agent]) AS user_agents, count(DISTINCT [uri_c]) AS uris,
       list(DISTINCT day ORDER BY day) AS days
FROM candidate_requests
WHERE site = 'BC'
GROUP BY ALL
