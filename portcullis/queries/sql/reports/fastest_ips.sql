SELECT site, day, client_ip, country, time_window, num_requests
FROM rate_limit_report
WHERE result = 'fastest-ips-not-black-or-whitelisted'
