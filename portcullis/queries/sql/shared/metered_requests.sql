-- The main site's requests that count against an address's rate limit.
SELECT *
FROM main_requests
WHERE client_ip IS NOT NULL AND unixtime IS NOT NULL
    AND terminating_rule IN ('Default_Action', 'rate-limit')
