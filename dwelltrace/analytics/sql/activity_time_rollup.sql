-- uses: linked_segments
SELECT CASE grouping(start_day, activity_type) WHEN 0 THEN 'day_activity' WHEN 1 THEN 'day'
            WHEN 2 THEN 'activity' ELSE 'all' END AS grain,
       start_day, activity_type, count(*) AS segment_count,
       count(DISTINCT session_id) AS session_count, sum(length_ms)::BIGINT AS total_ms,
       avg(length_ms) AS mean_ms, max(length_ms) AS max_ms
FROM (SELECT *, epoch_ms(start_ms)::DATE AS start_day FROM linked_segments)
GROUP BY CUBE (start_day, activity_type)
HAVING count(*) > 0
