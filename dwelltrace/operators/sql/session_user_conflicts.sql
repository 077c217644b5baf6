-- uses: session_summary
SELECT e.session_id, e.user_id, count(*) OVER (PARTITION BY e.session_id) AS user_count,
       count(*) AS event_count, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms,
       e.user_id IS NOT DISTINCT FROM s.user_id AS is_attributed
FROM activity_events AS e
JOIN session_summary AS s USING (session_id)
WHERE e.user_id IS NOT NULL
GROUP BY e.session_id, e.user_id, s.user_id
QUALIFY user_count >= 2
