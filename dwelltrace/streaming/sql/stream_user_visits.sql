SELECT user_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS event_count,
       count(DISTINCT session_id) AS session_count
FROM (SELECT *, count(*) FILTER (gap_ms > 1800000)
                    OVER (PARTITION BY user_id ORDER BY ts_ms) AS visit_no
      FROM (SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) AS gap_ms
            FROM activity_events
            WHERE user_id IS NOT NULL))
GROUP BY user_id, visit_no
