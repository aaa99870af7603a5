WITH held AS (
    SELECT rule_id, (epoch_us(valid_from) + 999) // 1000 AS began,
           arg_max(version_id, (valid_from, version_id)) AS version_id
    FROM rule_versions
    GROUP BY rule_id, began
), spans AS (
    SELECT v.rule_id, v.version_id, v.began,
           least(86400000, min(v.began - other.began) FILTER (other.began < v.began)) AS ms_before,
           least(86400000, min(other.began - v.began) FILTER (other.began > v.began)) AS ms_after
    FROM held v JOIN held other USING (rule_id)
    GROUP BY ALL
), nearby AS (
    SELECT spans.*, client_ip, unixtime - began AS since
    FROM logged_requests
    JOIN spans ON terminating_rule = rule_id
    WHERE since >= -ms_before AND since < ms_after
)
SELECT rule_id, version_id, ms_before, ms_after,
       count(*) FILTER (since < 0) AS requests_before,
       count(*) FILTER (since >= 0) AS requests_after,
       count(DISTINCT client_ip) - count(DISTINCT client_ip) FILTER (since < 0)
           AS new_addresses,
       count(DISTINCT client_ip) - count(DISTINCT client_ip) FILTER (since >= 0)
           AS lost_addresses
FROM nearby
GROUP BY ALL
