-- uses: refresh_states
-- A session counts from each refresh that leaves it active until its next one or its timeout.
WITH latest AS (
    SELECT session_id, (floor(received_ms / 5000)::BIGINT + 1) * 5000 AS refresh_ms,
           (max(max({'ts': ts_ms, 'seq': seq, 'name': activity_type}))
               OVER (PARTITION BY session_id ORDER BY refresh_ms)).name AS activity_type
    FROM activity_events
    GROUP BY session_id, refresh_ms
), changes AS (
    SELECT activity_type, unnest([1, -1]) AS change,
           unnest([refresh_ms, least(next_refresh_ms,
                                     (floor((end_ms + 60000) / 5000)::BIGINT + 1) * 5000)]) AS at_ms
    FROM refresh_states JOIN latest USING (session_id, refresh_ms)
    WHERE NOT marked AND refresh_ms - end_ms <= 60000
)
SELECT at_ms AS refresh_ms, activity_type,
       (sum(sum(change)) OVER (PARTITION BY activity_type ORDER BY at_ms))::BIGINT
           AS active_sessions,
       sum(change)::BIGINT AS net_change
FROM changes
WHERE at_ms <= 1743379200000
GROUP BY at_ms, activity_type
HAVING sum(change) <> 0
