WITH counts AS (
    SELECT site, time_window AS bucket, count(*) AS requests,
           count(*) FILTER (action = 'BLOCK') AS blocks
    FROM logged_requests
    GROUP BY ALL
), grid AS (
    SELECT site, event_date + to_minutes(5 * slot) AS time_window
    FROM (SELECT DISTINCT event_date FROM logged_requests WHERE unixtime IS NOT NULL),
         range(288) AS slots(slot),
         (VALUES ('BC'), ('ECP')) AS sites(site)
)
SELECT grid.site, time_window,
       coalesce(max(requests) FILTER (bucket = time_window), 0) AS num_requests,
       coalesce(max(blocks) FILTER (bucket = time_window), 0) AS num_blocked,
       coalesce(sum(requests), 0) / 12 AS trailing_mean
FROM grid
LEFT JOIN counts
    ON counts.site = grid.site AND bucket BETWEEN time_window - INTERVAL 55 MINUTE AND time_window
GROUP BY ALL
