WITH daily AS (
    SELECT c_session, count(DISTINCT [user_agent]) AS user_agents
    FROM candidate_requests
    WHERE site = 'BC'
    GROUP BY c_session, day
), tried AS (
    SELECT *, unnest([1, 2, 3, 5, 9, 15, 25])::BIGINT AS threshold FROM session_labels
), judged AS (
    SELECT threshold, c_session, label, bool_or(coalesce(user_agents, 0) > threshold) AS flagged
    FROM tried
    LEFT JOIN daily USING (c_session)
    GROUP BY ALL
)
SELECT threshold, count(*) FILTER (flagged) AS flagged_sessions,
       count(*) FILTER (flagged AND label) AS caught,
       count(*) FILTER (flagged AND NOT label) AS false_alarms,
       count(*) FILTER (NOT flagged AND label) AS missed,
       avg(label::INTEGER) FILTER (flagged) AS "precision",
       avg(flagged::INTEGER) FILTER (label) AS recall
FROM judged
GROUP BY threshold
