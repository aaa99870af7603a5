SELECT site, day,
       count(*) FILTER (kind = 'stored') AS rows_before,
       count(*) FILTER (kind = 'new') AS rows_inserted,
       count(*) FILTER (kind = 'line') - rows_inserted AS lines_ignored,
       rows_before + rows_inserted AS rows_after
FROM (
    SELECT site, day, 'stored' AS kind FROM raw_logs
    UNION ALL SELECT site, day, 'new' FROM new_requests
    UNION ALL SELECT site, day, 'line' FROM delivered_records
)
GROUP BY site, day
