SELECT session_id, min(minute) * 60000 AS start_ms, count(*) AS minute_count,
       sum(events)::BIGINT AS event_count, max(events) AS peak_events
FROM (SELECT *, minute - row_number() OVER (PARTITION BY session_id ORDER BY minute) AS run
      FROM (SELECT session_id, floor(ts_ms / 60000)::BIGINT AS minute, count(*) AS events
            FROM activity_events
            GROUP BY session_id, minute
            HAVING count(*) >= 20))
GROUP BY session_id, run
