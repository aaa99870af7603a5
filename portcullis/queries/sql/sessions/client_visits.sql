WITH gaps AS (
    SELECT *,
           unixtime
               - lag(unixtime) OVER (PARTITION BY client_ip, user_agent ORDER BY unixtime) AS gap
    FROM main_requests
    WHERE client_ip IS NOT NULL AND unixtime IS NOT NULL
), visits AS (
    SELECT *, count(*) FILTER (gap > 1800000)
        OVER (PARTITION BY client_ip, user_agent ORDER BY unixtime) AS visit
    FROM gaps
)
SELECT client_ip, user_agent, min(unixtime) AS start_unixtime, max(unixtime) AS end_unixtime,
       count(*) AS num_requests, count(DISTINCT nullif(c_session, '')) AS sessions,
       first(uri_c ORDER BY unixtime, request_id, day) AS entry_uri
FROM visits
GROUP BY client_ip, user_agent, visit
