SELECT cookie, c_session, count(*) AS num_requests FROM main_requests GROUP BY ALL
