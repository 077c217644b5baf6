-- uses: refresh_states
SELECT now.session_id, now.refresh_ms AS reopened_ms,
       CASE WHEN before.marked THEN 'marker' ELSE 'timeout' END AS ended_by,
       before.end_ms AS previous_end_ms, now.end_ms
FROM refresh_states AS now
JOIN refresh_states AS before
  ON before.session_id = now.session_id AND before.version_no = now.version_no - 1
WHERE NOT now.marked AND now.refresh_ms - now.end_ms <= 60000
  AND (before.marked OR now.refresh_ms - 5000 - before.end_ms > 60000)
