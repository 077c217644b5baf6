SELECT window_start_ms, activity_type, count(*) AS event_count,
       count(DISTINCT session_id) AS session_count, count(DISTINCT user_id) AS user_count
FROM (SELECT *, (floor(ts_ms / 300000)::BIGINT - unnest([0, 1])) * 300000 AS window_start_ms
      FROM activity_events)
GROUP BY window_start_ms, activity_type
