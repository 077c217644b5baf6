-- uses: activity_segments
SELECT session_id, (segment_no + 99) // 100 AS page_no,
       list(struct_pack(session_id, user_id, segment_no, activity_type, start_ms, end_ms)
            ORDER BY segment_no) AS segments
FROM activity_segments
GROUP BY session_id, page_no
