SELECT session_id, min(received_ms) AS first_received_ms, max(received_ms) AS last_received_ms,
       min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS event_count,
       bool_or(activity_type = 'end') AS marked,
       record_no < max(record_no) OVER (PARTITION BY session_id)
           OR 1743379200000 - max(received_ms) > 1800000 AS retired
FROM (SELECT *, count(*) FILTER (gap_ms > 1800000)
                    OVER (PARTITION BY session_id ORDER BY received_ms) AS record_no
      FROM (SELECT *, received_ms - lag(received_ms)
                          OVER (PARTITION BY session_id ORDER BY received_ms) AS gap_ms
            FROM activity_events))
GROUP BY session_id, record_no
