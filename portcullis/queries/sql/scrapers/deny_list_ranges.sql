WITH known AS (
    SELECT client_ip, num_scraped, safe_to_block FROM address_usage WHERE all_sites
    UNION ALL
    SELECT client_ip, 0, false FROM ip_list_entries WHERE list_name = 'allow' AND removed_at IS NULL
), parsed AS (
    SELECT *,
           [try_cast(n AS UTINYINT)::BIGINT FOR n IN string_split(client_ip, '.')] AS octets
    FROM known
    WHERE len(octets) = 4 AND array_to_string(octets, '.') = client_ip
), numbered AS (
    SELECT ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4] AS number,
           sum(num_scraped) AS num_scraped, bool_and(safe_to_block) AS safe
    FROM parsed
    GROUP BY ALL
), sized AS (
    SELECT *, unnest([1, 2, 4, 8, 16, 32, 64, 128, 256]) AS size FROM numbered
), clean AS (
    SELECT size, number // size * size AS start, min(number) AS lowest, count(*) AS addresses,
           sum(num_scraped)::BIGINT AS num_scraped
    FROM sized
    GROUP BY ALL
    HAVING bool_and(safe)
)
SELECT concat_ws('.', start >> 24, (start >> 16) % 256, (start >> 8) % 256, start % 256)
           || '/' || (32 - log2(size))::INTEGER AS cidr,
       addresses, num_scraped
FROM clean
WHERE NOT EXISTS (
    SELECT 1
    FROM clean fuller
    WHERE fuller.start >> 8 = clean.start >> 8 AND fuller.addresses > clean.addresses
        AND clean.lowest BETWEEN fuller.start AND fuller.start + fuller.size - 1
)
QUALIFY size = min(size) OVER (PARTITION BY lowest)
