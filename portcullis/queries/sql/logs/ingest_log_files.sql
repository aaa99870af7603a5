SELECT file_path, line_no, site, day, request_id, unixtime, action, terminating_rule, client_ip,
       country, method, uri, params, len(header_names) AS num_headers, len(labels) AS num_labels
FROM parsed_requests
WHERE file_path IS NOT NULL
