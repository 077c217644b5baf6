-- uses: session_summary
SELECT session_id, CASE WHEN e.status IS NULL THEN s.user_id ELSE e.user_id END AS user_id,
       least(s.start_ms, e.start_ms) AS start_ms, greatest(s.end_ms, e.end_ms) AS end_ms,
       CASE WHEN 1743379200000 - greatest(s.end_ms, e.end_ms) > 60000 THEN 'end'
            WHEN e.status IS NULL THEN s.status
            WHEN e.end_reason = 'marker' THEN 'end' ELSE 'active' END AS status,
       CASE WHEN e.status IS NULL THEN 'stored' WHEN s.status IS NULL THEN 'new'
            ELSE 'both' END AS origin
FROM stored_sessions AS s
FULL JOIN session_summary AS e USING (session_id)
