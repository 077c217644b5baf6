-- Each event with the activity before it in its session and the time since then.
SELECT *, lag(activity_type) OVER w AS previous_activity, ts_ms - lag(ts_ms) OVER w AS gap_ms
FROM activity_events
WINDOW w AS (PARTITION BY session_id ORDER BY ts_ms, seq)
