SELECT seq, session_id, ts_ms, coalesce(user_id, earlier, later) AS user_id,
       CASE WHEN user_id IS NOT NULL THEN 'own' WHEN earlier IS NOT NULL THEN 'earlier'
            WHEN later IS NOT NULL THEN 'later' ELSE 'none' END AS user_source
FROM (SELECT *,
             last_value(user_id IGNORE NULLS)
                 OVER (PARTITION BY session_id ORDER BY ts_ms, seq) AS earlier,
             last_value(user_id IGNORE NULLS)
                 OVER (PARTITION BY session_id ORDER BY ts_ms DESC, seq DESC) AS later
      FROM activity_events)
