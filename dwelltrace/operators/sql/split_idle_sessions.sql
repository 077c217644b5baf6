-- uses: event_gaps
SELECT session_id, stretch_no, first(user_id ORDER BY ts_ms, seq) AS user_id,
       min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS event_count,
       last(activity_type ORDER BY ts_ms, seq) = 'end' AS marked,
       min(ts_ms) - lag(max(ts_ms)) OVER (PARTITION BY session_id ORDER BY stretch_no)
           AS idle_before_ms
FROM (SELECT *, count(*) FILTER (gap_ms IS NULL OR gap_ms > 60000
                                 OR (previous_activity = 'end' AND activity_type <> 'end'))
                    OVER (PARTITION BY session_id ORDER BY ts_ms, seq) AS stretch_no
      FROM event_gaps)
GROUP BY session_id, stretch_no
