-- The delivered requests that the logs don't hold.
SELECT * FROM first_lines ANTI JOIN raw_logs USING (site, request_id)
