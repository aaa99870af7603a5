WITH moves AS (
    SELECT user_agents IS NOT NULL AS scraper, uri_c AS from_uri,
           lead(uri_c) OVER (PARTITION BY c_session, day ORDER BY unixtime, request_id) AS to_uri
    FROM unique_requests LEFT JOIN scraper_sessions USING (site, day, c_session)
    WHERE c_session <> '' AND unixtime IS NOT NULL AND uri_c IS NOT NULL
)
SELECT scraper, from_uri, to_uri, count(*) AS num_transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY scraper, from_uri) AS probability
FROM moves
WHERE to_uri IS NOT NULL
GROUP BY scraper, from_uri, to_uri
