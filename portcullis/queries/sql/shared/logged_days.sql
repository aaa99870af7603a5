-- The sites and days that have log rows.
SELECT DISTINCT site, day FROM raw_logs
