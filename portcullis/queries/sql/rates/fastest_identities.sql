SELECT day, c_session, time_window, count(*) AS num_requests
FROM main_requests
WHERE uri = '/artikeldetails' AND c_session <> ''
GROUP BY day, c_session, time_window
HAVING num_requests > 50
QUALIFY row_number() OVER (
    PARTITION BY day ORDER BY num_requests DESC, c_session, time_window
) <= 1000
