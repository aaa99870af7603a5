WITH RECURSIVE spread(step, client_ip, sessions, risk) AS (
    SELECT 1, client_ip, count(*), avg(flagged::DOUBLE) FROM session_addresses GROUP BY client_ip
    UNION ALL
    SELECT step + 1, client_ip, count(*), avg(session_risk)
    FROM (
        SELECT step, client_ip,
               if(flagged, 1, 0.85 * avg(risk) OVER (PARTITION BY c_session)) AS session_risk
        FROM spread JOIN session_addresses USING (client_ip)
        WHERE step < 10
    )
    GROUP BY step, client_ip
)
SELECT client_ip, sessions, risk FROM spread WHERE step = 10
