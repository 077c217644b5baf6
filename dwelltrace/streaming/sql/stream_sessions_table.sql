-- uses: message_sessions
SELECT session_id, user_id, start_ms, end_ms,
       CASE WHEN marked OR end_ms < 1743638400000 - 60000 THEN 'end' ELSE 'active' END AS status
FROM message_sessions
