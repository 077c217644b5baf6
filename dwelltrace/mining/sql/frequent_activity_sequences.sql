-- Grows each frequent pattern by one step, from the earliest place where a session completes it.
-- uses: activity_segments
WITH RECURSIVE total AS (
    SELECT count(DISTINCT session_id) AS sessions FROM activity_events
), matches AS (
    SELECT DISTINCT session_id, []::VARCHAR[] AS pattern, 0::BIGINT AS place FROM activity_events
    UNION ALL
    SELECT session_id, longer, min(segment_no)
    FROM (SELECT session_id, list_append(pattern, activity_type) AS longer, segment_no
          FROM matches JOIN activity_segments USING (session_id)
          WHERE segment_no > place AND len(pattern) < 4)
    GROUP BY session_id, longer
    QUALIFY count(*) OVER (PARTITION BY longer) * 50 >= (SELECT sessions FROM total)
)
SELECT pattern[1] AS step_1, pattern[2] AS step_2, pattern[3] AS step_3, pattern[4] AS step_4,
       len(pattern) AS pattern_length, count(*) AS session_count,
       count(*) / (SELECT sessions FROM total) AS support
FROM matches
WHERE len(pattern) >= 2
GROUP BY pattern
