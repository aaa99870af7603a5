SELECT request_id, day, client_ip, unixtime, min(entry_id) FILTER (list_name = 'deny') AS entry_id
FROM covered_requests
WHERE site = 'BC' AND action = 'ALLOW'
GROUP BY ALL
HAVING bool_or(list_name = 'deny') AND NOT bool_or(list_name = 'allow')
