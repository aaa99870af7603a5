-- The scraper addresses that any two days share, and that either has.
WITH pools AS (
    SELECT day, list(DISTINCT client_ip) AS pool
    FROM tagged_requests
    WHERE site = 'BC' AND scraper AND client_ip IS NOT NULL
    GROUP BY ALL
)
SELECT a.day AS day_a, b.day AS day_b, len(list_intersect(a.pool, b.pool)) AS shared_addresses,
       len(list_distinct(a.pool || b.pool)) AS all_addresses
FROM pools a JOIN pools b ON a.day < b.day
