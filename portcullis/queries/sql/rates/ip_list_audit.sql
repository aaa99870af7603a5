SELECT entry_id, list_name, count(unixtime) AS num_requests,
       count(*) FILTER (list_name || ' ' || action IN ('deny ALLOW', 'allow BLOCK')) AS violations,
       max(unixtime) AS last_unixtime
FROM ip_list_entries LEFT JOIN covered_requests USING (entry_id, list_name)
GROUP BY ALL
