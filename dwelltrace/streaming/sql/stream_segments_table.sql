-- uses: decode_events
SELECT session_id, row_number() OVER w AS segment_no, user_id, activity_type, ts_ms AS start_ms,
       coalesce(lead(ts_ms) OVER w, last_ms) AS end_ms
FROM (SELECT *, max(ts_ms) OVER (PARTITION BY session_id) AS last_ms,
             lag(activity_type) OVER (PARTITION BY session_id ORDER BY ts_ms, seq) AS before
      FROM decode_events)
WHERE before IS DISTINCT FROM activity_type
WINDOW w AS (PARTITION BY session_id ORDER BY ts_ms, seq)
