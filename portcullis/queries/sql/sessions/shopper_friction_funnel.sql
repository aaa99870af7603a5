WITH steps AS (
    SELECT site, list({
        'time': unixtime, 'id': request_id, 'action': action, 'rule': terminating_rule,
        'uri': uri, 'page': uri_c
    } ORDER BY unixtime, request_id) AS requests
    FROM candidate_requests ANTI JOIN scraper_sessions USING (site, day, c_session)
    WHERE unixtime IS NOT NULL
    GROUP BY site, day, c_session
), journeys AS (
    SELECT site,
           [r FOR r IN requests IF r.action IN ('BLOCK', 'CAPTCHA')][1] AS interruption,
           [r FOR r IN requests IF r.action = 'ALLOW'] AS let_in,
           [r.time FOR r IN let_in IF r.uri = '/artikeldetails'][1] AS view_time,
           [r.time FOR r IN let_in IF r.page = '/basket&rm=add' AND r.time > view_time][1]
               AS addition_time,
           [r.time FOR r IN let_in IF r.uri = '/checkout' AND r.time > addition_time][1]
               AS checkout_time,
           let_in[-1].time AS last_time
    FROM steps
)
SELECT site, interruption.action AS action, interruption.rule AS terminating_rule,
       count(*) AS journeys, count(view_time) AS viewed, count(addition_time) AS added,
       count(checkout_time) AS checked_out,
       count(*) FILTER (last_time > interruption.time) AS resumed
FROM journeys
GROUP BY 1, 2, 3
