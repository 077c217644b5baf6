-- uses: event_gaps
SELECT timeout_ms::BIGINT AS timeout_ms, count(session_id) AS gaps_over,
       count(DISTINCT session_id) AS sessions_affected,
       (SELECT count(DISTINCT session_id) FROM activity_events) AS session_count,
       count(DISTINCT session_id)
           / nullif((SELECT count(DISTINCT session_id) FROM activity_events), 0) AS affected_share
FROM (VALUES (15000), (30000), (60000), (300000), (1800000)) AS candidates(timeout_ms)
LEFT JOIN event_gaps ON gap_ms > timeout_ms AND previous_activity <> 'end'
GROUP BY timeout_ms
