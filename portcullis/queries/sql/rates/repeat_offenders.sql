WITH dates AS (
    SELECT client_ip, event_date, count(*) AS blocks,
           event_date - (rank() OVER (PARTITION BY client_ip ORDER BY event_date))::INTEGER
               AS streak
    FROM metered_requests
    WHERE action = 'BLOCK' AND terminating_rule = 'rate-limit'
    GROUP BY client_ip, event_date
)
SELECT client_ip, sum(blocks)::BIGINT AS num_blocked, count(*) AS dates_blocked,
       min(event_date) AS first_date, max(event_date) AS last_date,
       list_max(map_values(histogram(streak)))::BIGINT AS longest_streak
FROM dates
GROUP BY client_ip
HAVING dates_blocked >= 2
