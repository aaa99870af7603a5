WITH dates AS (
    SELECT product, event_date,
           event_date - lag(event_date) OVER (PARTITION BY product ORDER BY event_date) AS gap
    FROM tagged_requests
    WHERE site = 'BC' AND scraper AND uri = '/artikeldetails'
        AND product IS NOT NULL AND unixtime IS NOT NULL
    GROUP BY product, event_date
)
SELECT product, count(*) AS dates_scraped, min(event_date) AS first_date,
       max(event_date) AS last_date, min(gap) AS shortest_gap_days, max(gap) AS longest_gap_days
FROM dates
GROUP BY ALL
