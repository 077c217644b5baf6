-- uses: session_summary
SELECT session_id, user_id, start_ms, end_ms, row_number() OVER w AS visit_no,
       start_ms - max(end_ms) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS away_ms,
       count(*) OVER (PARTITION BY user_id ORDER BY start_ms
                      RANGE BETWEEN 604800000 PRECEDING AND 1 PRECEDING) AS sessions_prior_7d
FROM session_summary
WHERE user_id IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY start_ms, session_id)
