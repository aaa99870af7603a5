SELECT client_ip,
       count(*) FILTER (site = 'BC') AS bc_requests,
       count(*) FILTER (site = 'BC' AND action = 'BLOCK') AS bc_blocked,
       count(*) FILTER (site = 'ECP') AS ecp_requests,
       count(*) FILTER (site = 'ECP' AND action = 'BLOCK') AS ecp_blocked,
       CASE WHEN bc_blocked = 0 AND bool_or(site = 'BC' AND action = 'ALLOW') THEN 'BC'
            WHEN ecp_blocked = 0 AND bool_or(site = 'ECP' AND action = 'ALLOW') THEN 'ECP'
       END AS open_site
FROM logged_requests
WHERE client_ip IS NOT NULL
GROUP BY client_ip
HAVING bc_blocked + ecp_blocked > 0
