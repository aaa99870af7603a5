-- The main site's requests, each once as delivered on its earliest day.
SELECT * FROM main_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY day) = 1
