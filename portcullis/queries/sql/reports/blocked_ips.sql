SELECT site, day, client_ip, country, terminating_rule, num_requests
FROM rate_limit_report
WHERE result = 'ips-blocked-by-rate-limit'
