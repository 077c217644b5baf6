-- uses: session_summary, activity_segments
SELECT session_id, user_id, start_ms, end_ms, status, segment_count, first_activity,
       last_activity, end_ms - start_ms AS segment_ms
FROM session_summary
JOIN (SELECT session_id, count(*) AS segment_count,
             first(activity_type ORDER BY segment_no) AS first_activity,
             last(activity_type ORDER BY segment_no) AS last_activity
      FROM activity_segments
      GROUP BY session_id) USING (session_id)
