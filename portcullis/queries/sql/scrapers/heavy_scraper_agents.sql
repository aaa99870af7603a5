SELECT site, day, user_agent, count(*) FILTER (scraper) AS num_requests
FROM tagged_requests
GROUP BY ALL
HAVING num_requests > 5000
