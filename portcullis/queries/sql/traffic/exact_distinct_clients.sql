-- The counts that the daily client summaries estimate.
SELECT site, day, count(*) AS num_requests, count(DISTINCT client_ip) AS addresses,
       count(DISTINCT nullif(c_session, '')) AS sessions, count(DISTINCT user_agent) AS user_agents
FROM logged_requests
GROUP BY site, ROLLUP (day)
