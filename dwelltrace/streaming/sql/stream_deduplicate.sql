SELECT seq, session_id, user_id, activity_type, ts_ms, received_ms, batch_id
FROM activity_events
QUALIFY seq = min(seq) OVER (PARTITION BY session_id, user_id, activity_type, ts_ms)
