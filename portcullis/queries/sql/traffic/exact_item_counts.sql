-- The requests of every address, agent and path of the main site.
SELECT dimension, item, count(*) AS requests,
       (sum(count(*)) OVER (PARTITION BY dimension))::BIGINT AS total_requests
FROM (SELECT client_ip, user_agent, uri FROM main_requests)
UNPIVOT (item FOR dimension IN (client_ip, user_agent, uri))
GROUP BY dimension, item
