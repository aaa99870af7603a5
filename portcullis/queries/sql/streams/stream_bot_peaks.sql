WITH fast AS (
    SELECT site, day, bot_name, bot_category, user_agent, time_window, count(*) AS rate
    FROM logged_requests
    WHERE terminating_rule IN ('Default_Action', 'rate-limit')
        AND signal_nobrowser AND user_agent <> 'ios-de-1.0.0'
    GROUP BY ALL
    HAVING rate > 50
)
SELECT site, day, coalesce(max(rate), 0) AS peak, count(rate) AS fast_buckets
FROM logged_days LEFT JOIN fast USING (site, day)
GROUP BY ALL
