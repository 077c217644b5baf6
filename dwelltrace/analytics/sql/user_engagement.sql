WITH spans AS (
    SELECT user_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms
    FROM activity_events
    GROUP BY user_id, session_id
), levels AS (
    SELECT user_id, sum(sum(step)) OVER w AS open, lead(at_ms) OVER w - at_ms AS for_ms
    FROM (SELECT user_id, unnest([start_ms, end_ms]) AS at_ms, unnest([1, -1]) AS step FROM spans)
    GROUP BY user_id, at_ms
    WINDOW w AS (PARTITION BY user_id ORDER BY at_ms)
), times AS (
    SELECT user_id, coalesce(sum(open * for_ms), 0)::BIGINT AS session_ms,
           coalesce(sum(for_ms) FILTER (open > 0), 0)::BIGINT AS online_ms
    FROM levels
    GROUP BY user_id
)
SELECT user_id, count(*) AS event_count, count(DISTINCT session_id) AS session_count,
       count(DISTINCT epoch_ms(ts_ms)::DATE) AS active_days, min(ts_ms) AS first_ms,
       max(ts_ms) AS last_ms, session_ms, online_ms
FROM activity_events JOIN times USING (user_id)
GROUP BY user_id, session_ms, online_ms
