SELECT session_id, user_id, start_ms, end_ms,
       CASE WHEN marked OR 1743379200000 - end_ms > 60000 THEN 'end' ELSE 'active' END AS status,
       CASE WHEN marked THEN 'marker'
            WHEN 1743379200000 - end_ms > 60000 THEN 'timeout' END AS end_reason,
       ever_marked, event_count
FROM (SELECT session_id, first(user_id ORDER BY batch_id DESC, seq) AS user_id,
             min(ts_ms) AS start_ms, max(ts_ms) AS end_ms,
             bool_or(activity_type = 'end' AND batch_id = newest_batch) AS marked,
             bool_or(activity_type = 'end') AS ever_marked, count(*) AS event_count
      FROM (SELECT *, max(batch_id) OVER (PARTITION BY session_id) AS newest_batch
            FROM activity_events)
      GROUP BY session_id)
