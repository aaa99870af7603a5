WITH RECURSIVE reached(c_session, hops, nearest_scraper) USING KEY (c_session) AS (
    SELECT DISTINCT c_session, 0::BIGINT, c_session FROM scraper_sessions WHERE site = 'BC'
    UNION ALL
    SELECT b.c_session, min(hops) + 1, min(nearest_scraper)
    FROM reached
    JOIN session_addresses a USING (c_session)
    JOIN session_addresses b USING (client_ip)
    WHERE b.c_session NOT IN (SELECT c_session FROM recurring.reached)
    GROUP BY b.c_session
)
SELECT * FROM reached
