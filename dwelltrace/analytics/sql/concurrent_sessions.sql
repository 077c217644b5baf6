-- uses: session_summary
WITH edges AS (
    SELECT start_ms AS at_ms, true AS is_start FROM session_summary
    UNION ALL
    SELECT end_ms, false FROM session_summary
), open_at AS (
    SELECT at_ms, count(*) AS sessions
    FROM (SELECT DISTINCT at_ms FROM edges)
    JOIN session_summary ON at_ms BETWEEN start_ms AND end_ms
    GROUP BY at_ms
)
SELECT floor(at_ms / 60000)::BIGINT * 60000 AS minute_ms, count(*) FILTER (is_start) AS started,
       count(*) FILTER (NOT is_start) AS finished, max(sessions) AS peak_open
FROM edges JOIN open_at USING (at_ms)
GROUP BY minute_ms
