WITH mapped AS (
    SELECT event_id, user_id::VARCHAR AS user_id,
           CASE WHEN event_type = 'purchase' THEN 'end' ELSE event_type END AS activity_type,
           (epoch_us(ts) - (epoch_us(ts) % 1000 + 1000) % 1000) // 1000 AS ts_ms,
           user_id || '-' || floor(ts_ms / 259200000)::BIGINT AS session_id
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
), compared AS (
    SELECT *, max(ts_ms) OVER (PARTITION BY session_id) AS last_ms,
           lag(activity_type)
               OVER (PARTITION BY session_id ORDER BY ts_ms, event_id, activity_type) AS before
    FROM mapped
)
SELECT session_id, row_number() OVER w AS segment_no, user_id, activity_type, ts_ms AS start_ms,
       coalesce(lead(ts_ms) OVER w, last_ms) AS end_ms
FROM compared
WHERE before IS DISTINCT FROM activity_type
WINDOW w AS (PARTITION BY session_id ORDER BY ts_ms, event_id, activity_type)
