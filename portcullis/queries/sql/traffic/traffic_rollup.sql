SELECT (4 - bit_count(grouping(site, day, action, terminating_rule)))::BIGINT AS depth,
       site, day, action, terminating_rule,
       count(*) AS num_requests, count(DISTINCT client_ip) AS addresses
FROM logged_requests
GROUP BY ROLLUP (site, day, action, terminating_rule)
HAVING num_requests > 0
