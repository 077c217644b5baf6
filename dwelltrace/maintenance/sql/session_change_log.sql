-- uses: refresh_states
SELECT session_id, refresh_ms, version_no, user_id, start_ms, end_ms,
       CASE WHEN marked OR refresh_ms - end_ms > 60000 THEN 'end' ELSE 'active' END AS status,
       event_count, next_refresh_ms
FROM refresh_states
