-- The parsed requests of both logs.
SELECT * EXCLUDE (delivered_at, file_path, line_no) FROM parsed_requests WHERE file_path IS NULL
