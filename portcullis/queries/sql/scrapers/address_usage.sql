-- Every address with its scraper traffic and its other traffic, on the main site and on all.
WITH requests AS (
    SELECT *, bool_or(scraper) OVER (PARTITION BY site, c_session) AS ever_flagged,
           unnest([false, true]) AS all_sites
    FROM tagged_requests
)
SELECT all_sites, client_ip, count(*) FILTER (scraper) AS num_scraped,
       count(*) FILTER (NOT scraper) AS other_requests,
       count(DISTINCT c_session) FILTER (scraper) AS flagged_sessions,
       count(DISTINCT c_session) FILTER (c_session <> '' AND NOT ever_flagged) AS other_sessions,
       num_scraped > 0 AND other_sessions = 0 AS safe_to_block
FROM requests
WHERE client_ip IS NOT NULL AND (all_sites OR site = 'BC')
GROUP BY all_sites, client_ip
