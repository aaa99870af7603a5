SELECT site, day, bot_name, bot_category, user_agent, terminating_rule, num_requests
FROM rate_limit_report
WHERE result = 'user-agents-blocked-by-rate-limit'
