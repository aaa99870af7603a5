SELECT * EXCLUDE (all_sites)
FROM address_usage
WHERE NOT all_sites AND num_scraped > 0
    AND client_ip NOT IN (SELECT client_ip FROM ip_list_entries WHERE removed_at IS NULL)
