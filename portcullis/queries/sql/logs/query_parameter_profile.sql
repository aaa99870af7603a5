WITH numbered AS (
    SELECT site, uri_c, action, params, row_number() OVER () AS log_row FROM logged_requests
), pieces AS (
    SELECT *, unnest(string_split(params, '&')) AS piece FROM numbered
), decoded AS (
    SELECT site, uri_c, action, log_row,
           split_part(piece, '=', 1) AS raw_name, piece[len(raw_name) + 2:] AS raw_value,
           CASE WHEN NOT regexp_full_match(raw_name, '([^%]|%[0-9A-Fa-f]{2})*') THEN raw_name
               ELSE coalesce(try(url_decode(replace(raw_name, '+', ' '))), raw_name)
           END AS param_name,
           CASE WHEN NOT regexp_full_match(raw_value, '([^%]|%[0-9A-Fa-f]{2})*') THEN raw_value
               ELSE coalesce(try(url_decode(replace(raw_value, '+', ' '))), raw_value)
           END AS value
    FROM pieces
    WHERE piece <> ''
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY log_row, param_name) AS occurrences FROM decoded
)
SELECT site, uri_c, param_name, count(DISTINCT log_row) AS num_requests,
       count(DISTINCT log_row) FILTER (action = 'ALLOW') AS num_allowed,
       count(DISTINCT log_row) FILTER (occurrences > 1) AS num_doubled,
       count(DISTINCT value) AS distinct_values, max(len(value)) AS max_length,
       avg(regexp_full_match(value, '[0-9]+')::INTEGER) AS numeric_share
FROM counted
GROUP BY site, uri_c, param_name
