-- All sessions from which the sample for review is drawn.
SELECT day, c_session, scraper AS flagged,
       count(*) OVER (PARTITION BY day, scraper) AS stratum_size,
       stratum_size / least(stratum_size, 20) AS weight, count(*) AS num_requests
FROM tagged_requests
WHERE site = 'BC' AND c_session <> ''
GROUP BY day, c_session, scraper
