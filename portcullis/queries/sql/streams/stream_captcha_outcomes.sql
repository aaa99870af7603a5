SELECT c.request_id, c.day, c.client_ip, count(a.unixtime) > 0 AS passed,
       min(a.unixtime - c.unixtime) AS wait_ms
FROM (SELECT * FROM main_requests WHERE action = 'CAPTCHA') c
LEFT JOIN (SELECT * FROM main_requests WHERE action = 'ALLOW') a
    ON a.client_ip = c.client_ip AND a.user_agent IS NOT DISTINCT FROM c.user_agent
    AND a.unixtime > c.unixtime AND a.unixtime <= c.unixtime + 300000
WHERE c.client_ip IS NOT NULL AND c.unixtime IS NOT NULL
GROUP BY ALL
