SELECT day, client_ip, country, terminating_rule, count(*) AS num_requests
FROM main_requests SEMI JOIN rule_versions ON rule_id = terminating_rule AND rule_action = 'BLOCK'
WHERE action = 'BLOCK'
GROUP BY day, client_ip, country, terminating_rule
QUALIFY row_number() OVER (
    PARTITION BY day ORDER BY num_requests DESC, client_ip, country, terminating_rule
) <= 1000
