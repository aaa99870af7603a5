-- Each delivered request as its first line has it.
SELECT * EXCLUDE (delivered_at, file_path, line_no)
FROM parsed_requests
WHERE file_path IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY site, request_id ORDER BY delivered_at, file_path, line_no
) = 1
