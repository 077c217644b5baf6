-- The sessions of the valid messages, each delivery counted once.
-- uses: decode_events
SELECT session_id, first(user_id ORDER BY slot DESC, seq) AS user_id, min(ts_ms) AS start_ms,
       max(ts_ms) AS end_ms, bool_or(activity_type = 'end' AND slot = newest_slot) AS marked,
       count(DISTINCT seq) AS event_count
FROM (SELECT *, floor(received_ms / 5000) AS slot,
             max(floor(received_ms / 5000)) OVER (PARTITION BY session_id) AS newest_slot
      FROM decode_events)
GROUP BY session_id
