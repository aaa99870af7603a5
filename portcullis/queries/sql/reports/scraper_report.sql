SELECT site, day, result, uri_c, user_agent, product, num_requests, days, user_agents, full_uris,
       sessions, first_hour, last_hour, num_scraped, diff, window_in_hours
FROM (
    SELECT *, 'scraped-urls' AS result FROM scraped_urls
    UNION ALL BY NAME SELECT *, 'scraper-user-agents' AS result FROM scraper_user_agents
    UNION ALL BY NAME SELECT *, 'scraped-products' AS result FROM scraped_products
)
