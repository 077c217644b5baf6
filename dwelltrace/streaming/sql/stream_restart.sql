-- uses: session_summary, activity_segments
SELECT session_id, user_id, start_ms, end_ms, status, event_count, segment_count
FROM session_summary
JOIN (SELECT session_id, count(*) AS segment_count FROM activity_segments GROUP BY session_id)
     USING (session_id)
