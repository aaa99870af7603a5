SELECT * EXCLUDE (product, time_window, event_date, header_names, cookie, labels)
FROM logged_requests
