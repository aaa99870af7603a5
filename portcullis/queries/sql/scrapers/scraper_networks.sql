WITH ranges AS (
    SELECT *, split_part(cidr, '/', 1) AS address,
           try_cast(split_part(cidr, '/', 2) AS INTEGER) AS length,
           [try_cast(part AS UTINYINT) FOR part IN string_split(address, '.')] AS octets,
           array_to_string([lpad(bin(octet), 8, '0') FOR octet IN octets], '')[:length] AS prefix
    FROM ip_networks
    WHERE regexp_full_match(cidr, '[^/]*/[0-9]+')
), owners AS (
    SELECT client_ip, network_id, owner_name, kind
    FROM (
        SELECT client_ip,
               array_to_string([lpad(bin(octet), 8, '0') FOR octet IN octets], '') AS bits,
               unnest(range(33)) AS known_bits
        FROM ipv4_addresses
    )
    JOIN ranges ON prefix = bits[:known_bits]
    WHERE length <= 32 AND len(octets) = 4 AND array_to_string(octets, '.') = address
    QUALIFY row_number() OVER (PARTITION BY client_ip ORDER BY length DESC, network_id) = 1
)
SELECT network_id, owner_name, kind, count(*) AS num_requests,
       count(*) FILTER (scraper) AS num_scraped, count(DISTINCT client_ip) AS addresses
FROM tagged_requests LEFT JOIN owners USING (client_ip)
WHERE site = 'BC'
GROUP BY ALL
