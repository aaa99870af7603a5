-- Each day's five-minute counts per address, in ascending order.
SELECT day, list(rate ORDER BY rate) AS rates
FROM (SELECT day, client_ip, time_window, count(*) AS rate FROM metered_requests GROUP BY ALL)
GROUP BY ALL
