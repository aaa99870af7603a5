-- The requests that count towards scraper detection.
SELECT *
FROM logged_requests
WHERE len(c_session) > 0 AND NOT signal_nobrowser AND terminating_rule NOT IN (
    'waf-whitelist', 'bot-label-whitelist', 'seo-crawler', 'seo-crawler-vpn',
    'allow-newrelic-header-check'
)
