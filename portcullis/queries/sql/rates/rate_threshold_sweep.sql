WITH rates AS (
    SELECT client_ip, time_window, count(*) AS rate FROM metered_requests GROUP BY ALL
), thresholds AS (
    SELECT unnest([50, 100, 200, 400, 800, 1600])::BIGINT AS threshold
)
SELECT threshold, count(rate) AS buckets, count(DISTINCT client_ip) AS addresses,
       coalesce(sum(rate - threshold), 0)::BIGINT AS excess_requests,
       excess_requests / (SELECT sum(rate) FROM rates) AS excess_share
FROM thresholds LEFT JOIN rates ON rate > threshold
GROUP BY threshold
