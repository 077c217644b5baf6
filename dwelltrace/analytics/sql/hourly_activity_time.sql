-- uses: activity_segments
SELECT hour_ms, activity_type,
       sum(least(end_ms, hour_ms + 3600000) - greatest(start_ms, hour_ms))::BIGINT AS total_ms,
       count(*) AS segment_count, total_ms / 3600000 AS mean_concurrent
FROM (SELECT DISTINCT floor(ts_ms / 3600000)::BIGINT * 3600000 AS hour_ms FROM activity_events)
JOIN activity_segments ON start_ms < hour_ms + 3600000 AND end_ms > hour_ms
WHERE end_ms > start_ms
GROUP BY hour_ms, activity_type
