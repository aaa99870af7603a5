SELECT site, day, bot_name, bot_category, user_agent, time_window, num_requests
FROM rate_limit_report
WHERE result = 'fastest-bot-user-agents-not-black-or-whitelisted'
