-- uses: activity_segments
WITH pool AS (
    SELECT session_id, segment_no, user_id, activity_type, start_ms, end_ms, 0 AS generation
    FROM stored_segments SEMI JOIN activity_events USING (session_id)
    UNION ALL
    SELECT session_id, segment_no, user_id, activity_type, start_ms, end_ms, 1
    FROM activity_segments
), compared AS (
    SELECT *, max(end_ms) OVER (PARTITION BY session_id) AS last_ms,
           lag(activity_type)
               OVER (PARTITION BY session_id ORDER BY start_ms, generation, segment_no) AS before
    FROM pool
)
SELECT session_id, row_number() OVER w AS segment_no, user_id, activity_type, start_ms,
       coalesce(lead(start_ms) OVER w, last_ms) AS end_ms
FROM compared
WHERE before IS DISTINCT FROM activity_type
WINDOW w AS (PARTITION BY session_id ORDER BY start_ms, generation, compared.segment_no)
UNION ALL
SELECT session_id, segment_no, user_id, activity_type, start_ms, end_ms
FROM stored_segments ANTI JOIN activity_events USING (session_id)
