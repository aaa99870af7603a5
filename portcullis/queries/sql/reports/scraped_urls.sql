SELECT site, day, uri_c, count(*) AS num_requests, [day] AS days,
       count(DISTINCT [user_agent]) AS user_agents,
       count(DISTINCT [uri]) AS full_uris,
       count(DISTINCT [c_session]) AS sessions,
       min(unixtime) // 3600000 % 24 AS first_hour,
       max(unixtime) // 3600000 % 24 + 1 AS last_hour
FROM tagged_requests
WHERE scraper
GROUP BY site, day, uri_c
QUALIFY row_number() OVER (PARTITION BY site, day ORDER BY num_requests DESC, uri_c) <= 100
