WITH requests AS (
    SELECT day, strptime(day, '%Y/%m/%d')::DATE AS date, client_ip, scraper,
           unnest([1, 3, 7, 14]) AS lifetime_days
    FROM tagged_requests
    WHERE client_ip IS NOT NULL
), lists AS (
    SELECT DISTINCT client_ip, lifetime_days, true AS listed,
           date + unnest(generate_series(1, lifetime_days))::INTEGER AS date
    FROM requests
    WHERE scraper
)
SELECT day, lifetime_days::BIGINT AS lifetime_days, count(*) FILTER (scraper) AS num_scraped,
       count(listed) FILTER (scraper) AS scraped_stopped,
       count(listed) FILTER (NOT scraper) AS other_stopped,
       scraped_stopped / nullif(num_scraped, 0) AS stopped_share
FROM requests
LEFT JOIN lists USING (client_ip, lifetime_days, date)
GROUP BY day, lifetime_days
