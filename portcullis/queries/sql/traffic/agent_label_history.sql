WITH daily AS (
    SELECT user_agent, day, bot_name, bot_category, bot_verified
    FROM main_requests
    WHERE user_agent IS NOT NULL AND bot_name IS NOT NULL
    GROUP BY user_agent, day, bot_name, bot_category, bot_verified
    QUALIFY row_number() OVER (
        PARTITION BY user_agent, day ORDER BY count(*) DESC, bot_name, bot_category, bot_verified
    ) = 1
), versions AS (
    SELECT *
    FROM daily
    QUALIFY (bot_name, bot_category, bot_verified) IS DISTINCT FROM
        lag((bot_name, bot_category, bot_verified)) OVER (PARTITION BY user_agent ORDER BY day)
)
SELECT user_agent, day AS from_day,
       lead(day) OVER (PARTITION BY user_agent ORDER BY day) AS to_day,
       bot_name, bot_category, bot_verified
FROM versions
