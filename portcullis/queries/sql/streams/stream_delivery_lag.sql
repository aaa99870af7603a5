SELECT site, day, date_trunc('hour', make_timestamp(epoch_us(delivered_at))) AS delivery_hour,
       count(*) AS num_lines, count(*) FILTER (lag_ms > 3600000) AS late_lines,
       max(lag_ms) AS max_lag_ms
FROM (SELECT *, epoch_us(delivered_at) // 1000 - "timestamp" AS lag_ms FROM delivered_records)
GROUP BY ALL
