SELECT uri, uri_c, count(*) AS num_requests FROM main_requests GROUP BY ALL
