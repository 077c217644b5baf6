-- uses: stream_sessions_table, stream_segments_table
SELECT g.*, s.user_id AS session_user_id, s.start_ms AS session_start_ms,
       s.end_ms AS session_end_ms, s.status
FROM stream_segments_table AS g
JOIN stream_sessions_table AS s USING (session_id)
