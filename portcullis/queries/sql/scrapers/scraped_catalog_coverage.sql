WITH hits AS (
    SELECT product, count(*) AS times
    FROM tagged_requests
    WHERE site = 'BC' AND scraper AND action = 'ALLOW' AND uri = '/artikeldetails'
    GROUP BY ALL
)
SELECT category, count(*) AS articles, count(times) AS scraped_articles,
       count(times) / count(*) AS coverage,
       coalesce(sum(times), 0)::BIGINT AS num_hits,
       coalesce(sum(price_cents) FILTER (times > 0), 0)::BIGINT AS scraped_value_cents
FROM catalog_articles LEFT JOIN hits ON product = article_no
GROUP BY ALL
