-- uses: session_summary, message_sessions
SELECT session_id, CASE WHEN m.marked IS NULL THEN a.user_id ELSE m.user_id END AS user_id,
       least(a.start_ms, m.start_ms) AS start_ms, greatest(a.end_ms, m.end_ms) AS end_ms,
       CASE WHEN coalesce(m.marked, a.end_reason = 'marker')
                 OR greatest(a.end_ms, m.end_ms) < 1743638400000 - 60000
            THEN 'end' ELSE 'active' END AS status,
       coalesce(a.event_count, 0) + coalesce(m.event_count, 0) AS event_count
FROM session_summary AS a
FULL JOIN message_sessions AS m USING (session_id)
