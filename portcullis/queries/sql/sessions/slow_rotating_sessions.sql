WITH sightings AS (
    SELECT DISTINCT c_session, day, strptime(day, '%Y/%m/%d')::DATE AS seen, user_agent
    FROM candidate_requests ANTI JOIN scraper_sessions USING (site, c_session)
    WHERE site = 'BC'
), weeks AS (
    SELECT d.c_session, d.day, count(DISTINCT [s.user_agent]) AS agents
    FROM (SELECT DISTINCT c_session, day, seen FROM sightings) d
    JOIN sightings s ON s.c_session = d.c_session AND s.seen BETWEEN d.seen - 6 AND d.seen
    GROUP BY ALL
)
SELECT c_session, min(day) AS first_day, max(agents) AS peak_agents
FROM weeks
WHERE agents > 9
GROUP BY ALL
