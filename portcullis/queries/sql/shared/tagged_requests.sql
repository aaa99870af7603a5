-- The requests of both logs, with whether each is a scraper request.
SELECT r.*, s.c_session IS NOT NULL AS scraper
FROM logged_requests r
LEFT JOIN scraper_sessions s ON s.site = r.site AND s.day = r.day AND s.c_session = r.c_session
