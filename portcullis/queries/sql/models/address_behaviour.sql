-- The measures by which addresses are clustered.
SELECT client_ip, count(*) AS num_requests, count(DISTINCT user_agent) AS user_agents,
       count(DISTINCT nullif(c_session, '')) AS sessions,
       count(*) FILTER (action = 'BLOCK') / count(*) AS blocked_share,
       count(*) FILTER (uri = '/artikeldetails') / count(*) AS product_share
FROM main_requests
WHERE client_ip IS NOT NULL
GROUP BY ALL
