-- uses: linked_segments
SELECT activity_type AS from_activity, next_activity AS to_activity, count(*) AS transition_count,
       count(DISTINCT session_id) AS session_count,
       count(*) / sum(count(*)) OVER (PARTITION BY activity_type) AS probability,
       avg(length_ms) AS mean_dwell_ms
FROM linked_segments
WHERE next_activity IS NOT NULL
GROUP BY activity_type, next_activity
