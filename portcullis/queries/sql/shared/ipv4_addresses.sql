-- The main site's addresses that are well-formed IPv4, with their four numbers.
SELECT client_ip, [try_cast(part AS UTINYINT) FOR part IN string_split(client_ip, '.')] AS octets
FROM (SELECT DISTINCT client_ip FROM main_requests)
WHERE len(octets) = 4 AND array_to_string(octets, '.') = client_ip
