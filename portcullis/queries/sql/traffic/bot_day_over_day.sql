WITH daily AS (
    SELECT bot_name, event_date, count(*) AS requests
    FROM main_requests
    WHERE bot_name IS NOT NULL AND unixtime IS NOT NULL
    GROUP BY ALL
), day_before AS (
    SELECT bot_name, event_date + 1 AS event_date, requests AS earlier FROM daily
)
SELECT bot_name, event_date,
       coalesce(requests, 0) AS num_requests,
       coalesce(earlier, 0) AS previous_requests,
       CASE WHEN earlier IS NULL THEN 'appeared'
            WHEN requests IS NULL THEN 'vanished' ELSE 'active' END AS status,
       num_requests / earlier AS growth
FROM daily FULL JOIN day_before USING (bot_name, event_date)
WHERE event_date > (SELECT min(event_date) FROM daily)
    AND event_date <= (SELECT max(event_date) FROM daily)
