SELECT CASE WHEN header_names IS NOT NULL THEN coalesce(array_to_string(
           [header FOR header IN header_names IF header NOT IN ('cookie', 'referer')], ','
       ), '') END AS fingerprint,
       count(*) AS num_requests, count(*) FILTER (scraper) AS num_scraped,
       count(DISTINCT user_agent) AS user_agents, count(DISTINCT nullif(c_session, '')) AS sessions
FROM tagged_requests
WHERE site = 'BC'
GROUP BY fingerprint
