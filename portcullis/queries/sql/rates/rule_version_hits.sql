WITH effective AS (
    SELECT rule_id, version_id, rule_action, epoch_us(valid_from) AS since
    FROM rule_versions
    QUALIFY version_id = max(version_id) OVER (PARTITION BY rule_id, valid_from)
), decided AS (
    SELECT terminating_rule AS rule_id, version_id, unixtime, action <> rule_action AS differs
    FROM logged_requests
    ASOF LEFT JOIN effective ON terminating_rule = effective.rule_id AND unixtime * 1000 >= since
    WHERE terminating_rule IS NOT NULL AND unixtime IS NOT NULL
    UNION ALL BY NAME
    SELECT rule_id, version_id FROM rule_versions
)
SELECT rule_id, version_id, count(unixtime) AS num_requests,
       count(*) FILTER (differs) AS other_action, max(unixtime) AS last_unixtime
FROM decided
GROUP BY ALL
