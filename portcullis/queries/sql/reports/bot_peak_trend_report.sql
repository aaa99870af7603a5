WITH peaks AS (
    SELECT site, day, coalesce(max(num_requests), 0) AS peak
    FROM logged_days LEFT JOIN fastest_bot_agents USING (site, day)
    GROUP BY ALL
)
SELECT site, replace(day, '/', '-') AS day, peak,
       peak / greatest(max(peak) OVER (PARTITION BY site), 1) * 20 AS scaled
FROM peaks
