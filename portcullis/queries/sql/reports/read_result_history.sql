SELECT site, replace(day, '/', '-') AS day, stored.* EXCLUDE (site, day)
FROM logged_days
LEFT JOIN (
    SELECT * REPLACE (
        coalesce(bot_name, '') AS bot_name,
        coalesce(bot_category, '') AS bot_category,
        coalesce(user_agent, '') AS user_agent
    )
    FROM blocked_user_agents
) AS stored USING (site, day)
