-- Each request of both logs beside each list entry that covers it.
SELECT entry_id, list_name, r.*
FROM logged_requests r
JOIN ip_list_entries e
    ON e.client_ip = r.client_ip AND unixtime * 1000 >= epoch_us(added_at)
    AND unixtime * 1000 < coalesce(epoch_us(removed_at), 9223372036854775807)
