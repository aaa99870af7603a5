-- The raw records of both sites.
SELECT 'BC' AS site, * FROM requests_bc
UNION ALL
SELECT 'ECP' AS site, * FROM requests_ecp
