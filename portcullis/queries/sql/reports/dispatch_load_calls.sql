WITH resolved AS (
    SELECT call_id, called_at, forced,
           CASE WHEN report_arg IN ('rate-limit-report', 'r') THEN 'rate-limit-report'
                WHEN report_arg = 'scraper-report' THEN report_arg END AS report,
           CASE WHEN site_arg IS NULL OR site_arg IN ('BC', 'bc') THEN 'BC'
                WHEN site_arg IN ('ECP', 'ecp') THEN 'ECP' END AS site,
           CASE WHEN day_arg IS NULL THEN make_timestamp(epoch_us(called_at))::DATE - 1
                WHEN regexp_full_match(day_arg, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(day_arg AS DATE) END AS day
    FROM load_calls
), decided AS (
    SELECT *,
           CASE WHEN report IS NULL OR site IS NULL OR day IS NULL THEN 'rejected'
                WHEN forced OR row_number() OVER same_target = 1 THEN 'computed'
                ELSE 'skipped' END AS outcome
    FROM resolved
    WINDOW same_target AS (PARTITION BY report, site, day ORDER BY called_at, call_id)
), sizes AS (
    SELECT report, site, strptime(log_day, '%Y/%m/%d')::DATE AS day, count(*) AS size
    FROM (
        SELECT 'rate-limit-report' AS report, site, day AS log_day FROM rate_limit_report
        UNION ALL SELECT 'scraper-report', site, day FROM scraper_report
    )
    GROUP BY ALL
)
SELECT call_id, report, site, day, outcome,
       CASE WHEN outcome = 'computed' THEN coalesce(size, 0) END AS num_rows
FROM decided LEFT JOIN sizes USING (report, site, day)
