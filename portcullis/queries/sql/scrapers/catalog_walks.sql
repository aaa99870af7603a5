WITH steps AS (
    SELECT c_session, request_id, product::BIGINT AS article,
           lead(product::BIGINT) OVER in_order AS next_article,
           next_article - article AS step,
           row_number() OVER in_order AS position
    FROM unique_requests
    WHERE c_session <> '' AND unixtime IS NOT NULL AND uri = '/artikeldetails'
        AND regexp_full_match(product, '[0-9]{1,18}')
    WINDOW in_order AS (PARTITION BY c_session ORDER BY unixtime, request_id)
), runs AS (
    SELECT *, position - row_number() OVER (PARTITION BY c_session, step ORDER BY position) AS run
    FROM steps
    WHERE step <> 0
)
SELECT c_session, arg_min(request_id, position) AS first_request_id, step,
       count(*) + 1 AS num_requests, arg_min(article, position) AS first_article,
       arg_max(next_article, position) AS last_article
FROM runs
GROUP BY c_session, step, run
HAVING num_requests >= 10
