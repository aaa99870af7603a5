WITH requests AS (
    SELECT *, bool_or(terminating_rule = 'attack-signatures') OVER (PARTITION BY client_ip) AS scans
    FROM logged_requests
    WHERE client_ip IS NOT NULL
)
SELECT uri, count(DISTINCT client_ip) AS addresses,
       count(DISTINCT client_ip) FILTER (scans) AS scanners, count(*) AS num_requests,
       count(*) FILTER (terminating_rule = 'attack-signatures') AS num_caught,
       count(*) FILTER (action = 'ALLOW') AS num_allowed,
       max(unixtime) FILTER (action = 'ALLOW') AS last_allowed_unixtime
FROM requests
WHERE uri IS NOT NULL
GROUP BY uri
HAVING scanners >= 3 AND scanners > addresses / 2 AND num_allowed > 0
