-- Shopper requests per country in the log's last 48 hours, beside the mean of the dates before.
WITH span AS (
    SELECT strptime(min(day), '%Y/%m/%d') AS log_start,
           strptime(max(day), '%Y/%m/%d') - INTERVAL 1 DAY AS forecast_start
    FROM main_requests
), hours AS (
    SELECT country, date_trunc('hour', "timestamp") AS seen, count(*) AS requests
    FROM candidate_requests ANTI JOIN scraper_sessions USING (site, day, c_session)
    WHERE site = 'BC' AND country IS NOT NULL AND unixtime IS NOT NULL
    GROUP BY ALL
)
SELECT country, forecast_start + to_hours(ahead) AS hour_start,
       coalesce(max(requests) FILTER (seen = forecast_start + to_hours(ahead)), 0) AS actual,
       coalesce(sum(requests) FILTER (
           hour(seen) = ahead % 24 AND seen >= log_start AND seen < forecast_start
       ) / date_diff('day', log_start, forecast_start), 0) AS baseline
FROM hours, span, range(48) AS horizon(ahead)
GROUP BY country, ahead, log_start, forecast_start
HAVING min(seen) < forecast_start
