-- uses: session_summary
SELECT epoch_ms(start_ms)::DATE AS start_day, count(*) AS session_count,
       count(DISTINCT user_id) AS user_count,
       count(*) FILTER (user_id IS NULL) AS anonymous_sessions,
       count(*) FILTER (event_count = 1) AS bounced_sessions,
       count(*) FILTER (ever_marked) AS marked_sessions, sum(event_count)::BIGINT AS event_count,
       avg(length_ms) AS mean_duration_ms,
       list(length_ms ORDER BY length_ms)[(50 * count(*) + 99) // 100] AS p50_duration_ms,
       list(length_ms ORDER BY length_ms)[(95 * count(*) + 99) // 100] AS p95_duration_ms
FROM (SELECT *, end_ms - start_ms AS length_ms FROM session_summary)
GROUP BY start_day
