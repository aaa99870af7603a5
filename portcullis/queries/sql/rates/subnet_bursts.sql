SELECT array_to_string(octets[1:3], '.') || '.0/24' AS subnet, time_window,
       sum(rate)::BIGINT AS num_requests, count(*) AS addresses,
       max(rate) AS top_address_requests, max(rate) <= 400 AS spread_out
FROM (SELECT client_ip, time_window, count(*) AS rate FROM metered_requests GROUP BY ALL)
JOIN ipv4_addresses USING (client_ip)
GROUP BY subnet, time_window
HAVING num_requests > 400
