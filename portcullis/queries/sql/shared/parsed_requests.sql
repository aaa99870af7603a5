-- The logged and the delivered records with their parsed fields. Only the latter have a file_path.
WITH records AS (
    SELECT * FROM raw_logs
    UNION ALL BY NAME
    SELECT * FROM delivered_records
), listed AS (
    SELECT *,
           [lower(header.name) FOR header IN httprequest.headers] AS header_names,
           [
               regexp_extract(label.name, '(?s)^awswaf:managed:aws:bot-control:(.*)', 1)
               FOR label IN labels
           ] AS marks,
           httprequest.headers[list_position(header_names, 'cookie')].value AS cookie
    FROM records
), split AS (
    SELECT *,
           -- White space: controls 9 to 13 and 28 to 32, and the Unicode spaces that may break.
           array_to_string([chr(code::INTEGER) FOR code IN flatten([
               range(9, 14), range(28, 33), range(8192, 8199), range(8200, 8203),
               [5760, 8232, 8233, 8287, 12288]
           ])], '') AS spaces,
           [trim(piece, spaces) FOR piece IN string_split(cookie, ';')] AS pieces,
           [piece FOR piece IN pieces IF piece ILIKE 'session%'] AS session_pieces
    FROM listed
)
SELECT site,
       request_id,
       make_timestamp(split."timestamp" // 1000 * 1000000) AS "timestamp",
       split."timestamp" AS unixtime,
       day,
       action,
       terminatingruleid AS terminating_rule,
       httprequest.clientip AS client_ip,
       httprequest.country AS country,
       httprequest.httpmethod AS method,
       httprequest.uri AS uri,
       CASE WHEN starts_with(uri, '/ersatzteile-verschleissteile/')
           THEN '/ersatzteile-verschleissteile/...' ELSE uri
       END || '&' || regexp_extract(coalesce(httprequest.args, ''), '^rm=[a-zA-Z0-9]+') AS uri_c,
       httprequest.args AS params,
       httprequest.headers[list_position(header_names, 'user-agent')].value AS user_agent,
       httprequest.headers[list_position(header_names, 'referer')].value AS referer,
       CASE WHEN list_bool_and([contains(piece, '=') FOR piece IN session_pieces])
           THEN split_part(session_pieces[1], '=', 2)
       END AS c_session,
       list_contains(marks, 'bot:verified') AS bot_verified,
       [mark[len('bot:category:') + 1:] FOR mark IN marks IF mark ^@ 'bot:category:'][1]
           AS bot_category,
       [mark[len('bot:name:') + 1:] FOR mark IN marks IF mark ^@ 'bot:name:'][1] AS bot_name,
       list_contains(marks, 'signal:automated_browser') AS signal_automatedbrowser,
       list_contains(marks, 'signal:non_browser_user_agent') AS signal_nobrowser,
       list_contains(marks, 'signal:known_bot_data_center') AS signal_botdatacenter,
       nullif(regexp_extract(params, '(?s)^.*search=([^&]+)', 1), '') AS product,
       time_bucket(INTERVAL 5 MINUTE, epoch_ms(unixtime)) AS time_window,
       epoch_ms(unixtime)::DATE AS event_date,
       header_names,
       cookie,
       labels,
       delivered_at,
       file_path,
       line_no
FROM split
