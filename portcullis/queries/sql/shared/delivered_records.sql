-- The good delivered lines as raw records.
SELECT site, day, delivered_at, file_path, line_no,
       try_cast(record ->> '$.requestId' AS BIGINT) AS request_id,
       try_cast(record ->> '$.timestamp' AS BIGINT) AS "timestamp",
       record ->> '$.action' AS action,
       record ->> '$.terminatingRuleId' AS terminatingruleid,
       {
           'clientip': record ->> '$.httpRequest.clientIp',
           'country': record ->> '$.httpRequest.country',
           'httpmethod': record ->> '$.httpRequest.httpMethod',
           'uri': record ->> '$.httpRequest.uri',
           'args': record ->> '$.httpRequest.args',
           'headers': from_json(
               json_extract(record, '$.httpRequest.headers'),
               '[{"name": "VARCHAR", "value": "VARCHAR"}]'
           )
       } AS httprequest,
       from_json(json_extract(record, '$.labels'), '[{"name": "VARCHAR"}]') AS labels
FROM judged_lines
WHERE reason IS NULL
