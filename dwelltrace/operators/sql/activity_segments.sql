SELECT session_id, segment_no, first(user_id ORDER BY ts_ms, seq) AS user_id, activity_type,
       min(ts_ms) AS start_ms,
       coalesce(lead(min(ts_ms)) OVER (PARTITION BY session_id ORDER BY segment_no),
                max(ts_ms)) AS end_ms,
       count(*) AS event_count, max(ts_ms) AS last_event_ms
FROM (SELECT *, count(*) FILTER (changes) OVER (PARTITION BY session_id ORDER BY ts_ms, seq)
                    AS segment_no
      FROM (SELECT *, activity_type IS DISTINCT FROM lag(activity_type)
                          OVER (PARTITION BY session_id ORDER BY ts_ms, seq) AS changes
            FROM activity_events))
GROUP BY session_id, segment_no, activity_type
