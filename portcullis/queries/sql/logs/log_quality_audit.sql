SELECT site, day, count(*) AS num_rows,
       count(*) - count(DISTINCT request_id) AS repeated_rows,
       count(*) FILTER (strftime(event_date, '%Y/%m/%d') <> day) AS off_day,
       count(*) - count(unixtime) AS no_time,
       count(*) - count(client_ip) AS no_ip,
       count(*) - count(terminating_rule) AS no_rule,
       count(*) - count(user_agent) AS no_agent,
       count(*) - count(labels) AS no_labels
FROM logged_requests
GROUP BY ALL
