WITH moves AS (
    SELECT c_session, country, unixtime - lag(unixtime) OVER in_order AS gap,
           country <> lag(country) OVER in_order AS crosses_border
    FROM unique_requests
    WHERE c_session <> '' AND unixtime IS NOT NULL AND country IS NOT NULL
    WINDOW in_order AS (PARTITION BY c_session ORDER BY unixtime, request_id)
)
SELECT c_session, count(*) AS num_requests, count(DISTINCT country) AS countries,
       count(*) FILTER (crosses_border AND gap <= 600000) AS num_hops,
       min(gap) FILTER (crosses_border) AS fastest_hop_ms
FROM moves
GROUP BY c_session
HAVING num_hops > 0
