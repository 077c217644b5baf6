-- uses: session_summary
SELECT session_id, user_id, start_ms, end_ms, status FROM session_summary
