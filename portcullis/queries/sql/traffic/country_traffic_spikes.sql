WITH hours AS (
    SELECT country, date_trunc('hour', "timestamp") AS hour_start, count(*) AS num_requests
    FROM main_requests
    WHERE unixtime IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT *, hour_start - to_days(unnest(range(1, 8))::INTEGER) AS compared_hour
    FROM hours
    WHERE hour_start::DATE >= (SELECT min(hour_start)::DATE + 7 FROM hours)
)
SELECT j.country, j.hour_start, j.num_requests,
       median(coalesce(h.num_requests, 0))::BIGINT AS baseline
FROM judged j
LEFT JOIN hours h ON h.country IS NOT DISTINCT FROM j.country AND h.hour_start = j.compared_hour
GROUP BY j.country, j.hour_start, j.num_requests
HAVING j.num_requests > 50 AND j.num_requests > 3 * baseline
