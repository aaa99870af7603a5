-- The label and split of every session.
WITH latest AS (
    SELECT *
    FROM session_verdicts
    WHERE automated IS NOT NULL
    WINDOW newest_first AS (PARTITION BY c_session ORDER BY reviewed_at DESC, verdict_id DESC)
    QUALIFY row_number() OVER newest_first = 1
)
SELECT c_session, automated AS label,
       CASE WHEN automated IS NULL THEN 'unlabelled'
            WHEN verdict_id % 5 = 0 THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT c_session FROM main_requests WHERE c_session <> '')
LEFT JOIN latest USING (c_session)
