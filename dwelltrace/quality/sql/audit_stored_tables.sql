WITH totals AS (
    SELECT session_id, min(start_ms) AS first_ms, max(end_ms) AS last_ms, count(*) AS n,
           min(segment_no) AS first_no, max(segment_no) AS last_no
    FROM stored_segments
    GROUP BY session_id
), neighbours AS (
    SELECT *, lead(start_ms) OVER w AS next_ms, lead(activity_type) OVER w AS next_activity
    FROM stored_segments
    WINDOW w AS (PARTITION BY session_id ORDER BY segment_no)
)
SELECT session_id, 'swapped_bounds' AS issue FROM stored_sessions WHERE start_ms > end_ms
UNION SELECT session_id, 'no_segments' FROM stored_sessions ANTI JOIN totals USING (session_id)
UNION SELECT session_id, 'no_session' FROM totals ANTI JOIN stored_sessions USING (session_id)
UNION SELECT session_id, 'bounds_differ' FROM stored_sessions JOIN totals USING (session_id)
      WHERE least(start_ms, end_ms) <> first_ms OR greatest(start_ms, end_ms) <> last_ms
UNION SELECT session_id, 'bad_numbering' FROM totals WHERE first_no <> 1 OR last_no <> n
UNION SELECT session_id, 'not_contiguous' FROM neighbours WHERE end_ms <> next_ms
UNION SELECT session_id, 'unmerged_run' FROM neighbours WHERE activity_type = next_activity
