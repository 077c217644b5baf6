-- uses: session_summary, activity_segments
SELECT session_id, user_id, start_ms, end_ms, status, segments
FROM session_summary
JOIN (SELECT session_id,
             list(struct_pack(session_id, user_id, segment_no, activity_type, start_ms, end_ms)
                  ORDER BY segment_no) AS segments
      FROM activity_segments
      GROUP BY session_id) USING (session_id)
