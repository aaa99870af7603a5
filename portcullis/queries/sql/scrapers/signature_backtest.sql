WITH requests AS (
    SELECT *, dense_rank() OVER (ORDER BY day DESC) <= 3 AS on_trial
    FROM tagged_requests
    WHERE site = 'BC'
)
SELECT country, method, uri_c, referer, user_agent, signal_botdatacenter,
       count(*) FILTER (NOT on_trial) AS num_requests,
       count(*) FILTER (NOT on_trial AND scraper) AS num_scraped,
       count(*) FILTER (on_trial) AS trial_requests,
       count(*) FILTER (on_trial AND scraper) AS trial_scraped,
       num_scraped / num_requests AS scraped_share,
       trial_scraped / nullif(trial_requests, 0) AS trial_scraped_share
FROM requests
GROUP BY CUBE (country, method, uri_c, referer, user_agent, signal_botdatacenter)
HAVING bit_count(grouping(country, method, uri_c, referer, user_agent, signal_botdatacenter))
        = 6 - list_count([country, method, uri_c, referer, user_agent, signal_botdatacenter::TEXT])
    AND list_count([country, method, uri_c, referer, user_agent, signal_botdatacenter::TEXT])
        BETWEEN 1 AND 3
    AND num_scraped > 0
    AND 100 * num_scraped >= (SELECT count(*) FROM requests WHERE NOT on_trial AND scraper)
    AND 10 * num_scraped >= 9 * num_requests
