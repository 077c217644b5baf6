-- Segments with their length and their neighbours' activities.
-- uses: activity_segments
SELECT *, end_ms - start_ms AS length_ms, lag(activity_type) OVER w AS previous_activity,
       lead(activity_type) OVER w AS next_activity
FROM activity_segments
WINDOW w AS (PARTITION BY session_id ORDER BY segment_no)
