SELECT site, day, user_agent, count(*) AS num_requests,
       count(*) FILTER (scraper) AS num_scraped,
       count(*) FILTER (NOT scraper) AS diff,
       (max(unixtime) // 1000 - min(unixtime) // 1000) // 3600 % 24 AS window_in_hours
FROM tagged_requests SEMI JOIN heavy_scraper_agents USING (site, day, user_agent)
GROUP BY site, day, user_agent
QUALIFY row_number() OVER (PARTITION BY site, day ORDER BY count(*) DESC, user_agent) <= 1000
