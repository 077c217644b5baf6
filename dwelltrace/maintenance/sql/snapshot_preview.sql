SELECT 'sessions' AS source, row_number() OVER (ORDER BY session_id) AS row_no, session_id,
       user_id, NULL::BIGINT AS segment_no, NULL::VARCHAR AS activity_type, start_ms, end_ms, status
FROM stored_sessions
QUALIFY row_no <= 20
UNION ALL
SELECT 'segments', row_number() OVER (ORDER BY session_id, segment_no) AS row_no, session_id,
       user_id, segment_no, activity_type, start_ms, end_ms, NULL
FROM stored_segments
QUALIFY row_no <= 20
