WITH stale AS (
    SELECT site, day, unnest([
        'ips-blocked-by-rate-limit', 'user-agents-blocked-by-rate-limit',
        'fastest-ips-not-black-or-whitelisted', 'fastest-bot-user-agents-not-black-or-whitelisted'
    ]) AS result
    FROM (SELECT DISTINCT site, day FROM new_requests)
)
SELECT site, day, result,
       count(*) FILTER (NOT merged) AS rows_before,
       count(*) FILTER (merged) AS rows_after,
       coalesce(sum(num_requests) FILTER (NOT merged), 0)::BIGINT AS requests_before,
       coalesce(sum(num_requests) FILTER (merged), 0)::BIGINT AS requests_after
FROM stale LEFT JOIN rate_limit_rankings USING (site, day, result)
GROUP BY ALL
