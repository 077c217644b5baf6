-- The sessions of the events that are left, with how many each has lost.
WITH users AS (
    SELECT user_id, 1743379200000 - max(received_ms) > 1209600000 AS is_absent
    FROM activity_events
    GROUP BY user_id
), judged AS (
    SELECT *, coalesce(is_absent, bool_and(is_absent) OVER (PARTITION BY session_id), false) AS goes
    FROM activity_events LEFT JOIN users USING (user_id)
), remaining AS (
    SELECT *, max(batch_id) OVER (PARTITION BY session_id) AS newest_batch,
           lag(activity_type) OVER (PARTITION BY session_id ORDER BY ts_ms, seq) AS activity_before
    FROM (SELECT *, count(*) FILTER (goes) OVER (PARTITION BY session_id) AS lost FROM judged)
    WHERE NOT goes
)
SELECT session_id, first(user_id ORDER BY batch_id DESC, seq) AS user_id,
       min(ts_ms) AS start_ms, max(ts_ms) AS end_ms,
       if(bool_or(activity_type = 'end' AND batch_id = newest_batch)
          OR 1743379200000 - max(ts_ms) > 60000, 'end', 'active') AS status,
       count(*) AS event_count,
       count(*) FILTER (activity_type IS DISTINCT FROM activity_before) AS segment_count,
       max(lost) AS erased_events
FROM remaining
GROUP BY session_id
