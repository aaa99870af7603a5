-- Every pair of sessions whose products are nearly the same, by comparing all that share one.
WITH products AS (
    SELECT c_session, product, count(*) OVER (PARTITION BY c_session) AS size
    FROM main_requests
    WHERE c_session <> '' AND uri = '/artikeldetails' AND product IS NOT NULL
    GROUP BY c_session, product
    QUALIFY size >= 10
)
SELECT a.c_session AS session_a, b.c_session AS session_b, count(*) AS shared_products,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM products a JOIN products b ON a.product = b.product AND a.c_session < b.c_session
GROUP BY a.c_session, b.c_session, a.size, b.size
HAVING similarity >= 0.8
