SELECT session_id, list_no, status, item.segment_no AS segment_no, item.user_id AS user_id,
       item.activity_type AS activity_type, item.start_ms AS start_ms, item.end_ms AS end_ms
FROM (SELECT session_id, status, generate_subscripts(segments, 1) AS list_no,
             unnest(segments) AS item
      FROM stored_timelines)
