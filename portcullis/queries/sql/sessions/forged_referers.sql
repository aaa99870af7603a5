WITH claims AS (
    SELECT c_session, unixtime,
           split_part(split_part(referer[len('https://shop.example/'):], '?', 1), '#', 1) AS path
    FROM main_requests
    WHERE c_session <> '' AND unixtime IS NOT NULL AND referer ^@ 'https://shop.example/'
), checked AS (
    SELECT c_session, NOT EXISTS (
        SELECT 1 FROM main_requests r
        WHERE r.c_session = c.c_session AND r.uri = c.path AND r.unixtime < c.unixtime
    ) AS unbacked
    FROM claims c
)
SELECT c_session, count(*) AS num_referred, count(*) FILTER (unbacked) AS num_unbacked,
       num_unbacked / num_referred AS unbacked_share
FROM checked
GROUP BY c_session
HAVING num_unbacked > 0
