SELECT product, count(*) AS num_requests, count(DISTINCT client_ip) AS addresses
FROM main_requests
WHERE uri = '/artikeldetails'
GROUP BY ALL
