SELECT site, day, product
FROM tagged_requests SEMI JOIN heavy_scraper_agents USING (site, day, user_agent)
WHERE scraper AND uri = '/artikeldetails'
GROUP BY site, day, product
QUALIFY row_number() OVER (PARTITION BY site, day ORDER BY product) <= 200000
