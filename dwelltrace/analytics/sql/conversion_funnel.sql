WITH RECURSIVE steps(step_no, activity_type) AS (
    VALUES (1, 'view'), (2, 'add_to_cart'), (3, 'checkout'), (4, 'purchase')
), tries AS (
    SELECT session_id, step_no, ts_ms, seq FROM activity_events JOIN steps USING (activity_type)
), reached AS (
    SELECT *, NULL::BIGINT AS step_ms FROM tries WHERE step_no = 1
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ts_ms, seq) = 1
    UNION ALL
    SELECT t.*, t.ts_ms - r.ts_ms
    FROM reached AS r
    JOIN tries AS t ON t.session_id = r.session_id AND t.step_no = r.step_no + 1
    WHERE (t.ts_ms, t.seq) > (r.ts_ms, r.seq)
    QUALIFY row_number() OVER (PARTITION BY t.session_id ORDER BY t.ts_ms, t.seq) = 1
)
SELECT step_no::BIGINT AS step_no, activity_type, count(session_id) AS session_count,
       count(session_id) / nullif(lag(count(session_id)) OVER (ORDER BY step_no), 0) AS step_rate,
       list(step_ms ORDER BY step_ms)[(count(*) + 1) // 2] AS p50_step_ms
FROM steps LEFT JOIN reached USING (step_no)
GROUP BY step_no, activity_type
