-- Each session of either stored table, with its bounds and segments made to agree.
WITH covered AS (
    SELECT session_id, min(start_ms) AS first_ms, max(greatest(start_ms, end_ms)) AS last_ms,
           first(activity_type ORDER BY start_ms, segment_no) AS first_stored,
           last(activity_type ORDER BY start_ms, segment_no) AS last_stored,
           last(user_id ORDER BY start_ms, segment_no) AS last_user,
           count_if(activity_type IS DISTINCT FROM activity_before)::BIGINT AS runs
    FROM (SELECT *, lag(activity_type) OVER (PARTITION BY session_id ORDER BY start_ms, segment_no)
                    AS activity_before
          FROM stored_segments)
    GROUP BY session_id
), bounded AS (
    SELECT session_id, if(start_ms IS NULL, last_user, user_id) AS user_id, status AS stored,
           least(start_ms, end_ms, first_ms) AS from_ms,
           greatest(start_ms, end_ms, last_ms) AS to_ms,
           if(from_ms IS DISTINCT FROM first_ms, 'unknown', first_stored) AS first_activity,
           coalesce(last_stored, 'unknown') AS last_activity,
           coalesce(runs, 0) + (first_activity IS DISTINCT FROM first_stored)::INT AS segment_count
    FROM stored_sessions FULL JOIN covered USING (session_id)
)
SELECT session_id, user_id, from_ms AS start_ms, to_ms AS end_ms,
       if(coalesce(stored, last_activity) = 'end'
          OR 1740960000000 - to_ms > 60000, 'end', 'active') AS status,
       segment_count, first_activity, last_activity, to_ms - from_ms AS segment_ms
FROM bounded
