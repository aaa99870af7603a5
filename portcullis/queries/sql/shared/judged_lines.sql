-- Every delivered line, with the first reason to reject it, if there is one.
WITH lines AS (
    SELECT *,
           split_part(file_path, '/', 1) AS site,
           array_to_string(string_split(file_path, '/')[2:4], '/') AS day,
           CASE WHEN json_valid(body) THEN body END AS record
    FROM delivered_lines
)
SELECT *,
       CASE
           WHEN NOT regexp_full_match(file_path, '(BC|ECP)/[0-9]{4}/[0-9]{2}/[0-9]{2}/[^/]+')
               OR try_strptime(day, '%Y/%m/%d') IS NULL OR day LIKE '0000%' THEN 'bad_path'
           WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
           WHEN (json_type(record, '$.requestId') IN ('BIGINT', 'UBIGINT')
               AND json_type(record, '$.timestamp') IN ('BIGINT', 'UBIGINT')
               AND try_cast(record ->> '$.requestId' AS BIGINT) IS NOT NULL
               AND try_cast(record ->> '$.timestamp' AS BIGINT) IS NOT NULL) IS NOT TRUE
               THEN 'bad_field'
       END AS reason
FROM lines
