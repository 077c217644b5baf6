-- uses: activity_segments
WITH compared AS (
    SELECT *, max(ts_ms) OVER (PARTITION BY session_id) AS last_ms,
           lag(activity_type) OVER (PARTITION BY session_id ORDER BY ts_ms, seq) AS before
    FROM activity_events
    WHERE received_ms < 1742169600000
), published AS (
    SELECT session_id, row_number() OVER w AS segment_no, user_id, activity_type,
           ts_ms AS start_ms, coalesce(lead(ts_ms) OVER w, last_ms) AS end_ms
    FROM compared
    WHERE before IS DISTINCT FROM activity_type
    WINDOW w AS (PARTITION BY session_id ORDER BY ts_ms, seq)
)
SELECT session_id, segment_no, s.user_id, s.activity_type, s.start_ms, s.end_ms,
       CASE WHEN p.start_ms IS NULL THEN 'added'
            WHEN s.user_id IS NOT DISTINCT FROM p.user_id AND s.activity_type = p.activity_type
                 AND s.start_ms = p.start_ms AND s.end_ms = p.end_ms THEN 'same'
            ELSE 'changed' END AS change_type
FROM activity_segments AS s
LEFT JOIN published AS p USING (session_id, segment_no)
