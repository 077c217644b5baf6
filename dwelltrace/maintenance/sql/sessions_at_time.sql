SELECT session_id, first(user_id ORDER BY slot DESC, seq) AS user_id, min(ts_ms) AS start_ms,
       max(ts_ms) AS end_ms,
       CASE WHEN bool_or(activity_type = 'end' AND slot = newest_slot)
                 OR 1742169600000 - max(ts_ms) > 60000 THEN 'end' ELSE 'active' END AS status,
       count(*) AS event_count
FROM (SELECT *, floor(received_ms / 5000) AS slot,
             max(floor(received_ms / 5000)) OVER (PARTITION BY session_id) AS newest_slot
      FROM activity_events
      WHERE received_ms < 1742169600000)
GROUP BY session_id
