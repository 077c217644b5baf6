-- uses: refresh_states
SELECT session_id, (floor((end_ms + 60000) / 5000)::BIGINT + 1) * 5000 AS expired_ms, end_ms
FROM refresh_states
WHERE NOT marked AND refresh_ms - end_ms <= 60000 AND expired_ms <= 1743379200000
  AND (next_refresh_ms IS NULL OR expired_ms < next_refresh_ms)
