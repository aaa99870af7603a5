WITH pairs AS (
    SELECT c_session, unixtime - lag(unixtime) OVER in_order AS gap,
           user_agent IS DISTINCT FROM lag(user_agent) OVER in_order AS new_agent,
           client_ip IS DISTINCT FROM lag(client_ip) OVER in_order AS new_address
    FROM unique_requests
    WHERE c_session <> '' AND unixtime IS NOT NULL
    WINDOW in_order AS (PARTITION BY c_session ORDER BY unixtime, request_id)
)
SELECT c_session, count(*) + 1 AS num_requests, median(gap) AS median_gap_ms,
       stddev_pop(gap) / nullif(avg(gap), 0) AS gap_variation,
       count(*) FILTER (new_agent) AS agent_switches,
       count(*) FILTER (new_address) AS ip_switches
FROM pairs
WHERE gap IS NOT NULL
GROUP BY ALL
