-- The main site's distinct pairs of a session and an address, and whether the session was flagged.
SELECT DISTINCT c_session, client_ip,
       c_session IN (SELECT c_session FROM scraper_sessions WHERE site = 'BC') AS flagged
FROM main_requests
WHERE c_session <> '' AND client_ip IS NOT NULL
