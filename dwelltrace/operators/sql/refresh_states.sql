-- Each session's state after every refresh that handles events of it.
SELECT session_id, refresh_ms, row_number() OVER w AS version_no,
       first(user_id ORDER BY seq) AS user_id, min(min(ts_ms)) OVER w AS start_ms,
       max(max(ts_ms)) OVER w AS end_ms, bool_or(activity_type = 'end') AS marked,
       (sum(count(*)) OVER w)::BIGINT AS event_count, lead(refresh_ms) OVER w AS next_refresh_ms
FROM (SELECT *, (floor(received_ms / 5000)::BIGINT + 1) * 5000 AS refresh_ms FROM activity_events)
GROUP BY session_id, refresh_ms
WINDOW w AS (PARTITION BY session_id ORDER BY refresh_ms)
