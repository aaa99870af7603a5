SELECT request_id, day, unixtime, c_session, client_ip, user_agent, uri, params, action,
       num_requests IS NOT NULL AS heavy_agent
FROM tagged_requests LEFT JOIN heavy_scraper_agents USING (site, day, user_agent)
WHERE site = 'BC' AND scraper
