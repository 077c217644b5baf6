-- uses: linked_segments
SELECT session_id,
       coalesce(sum(ms) FILTER (activity_type = 'view'), 0)::BIGINT AS view_ms,
       coalesce(sum(ms) FILTER (activity_type = 'search'), 0)::BIGINT AS search_ms,
       coalesce(sum(ms) FILTER (activity_type = 'play'), 0)::BIGINT AS play_ms,
       coalesce(sum(ms) FILTER (activity_type = 'checkout'), 0)::BIGINT AS checkout_ms,
       sum(ms)::BIGINT - view_ms - search_ms - play_ms - checkout_ms AS other_ms,
       count(*) AS activity_count,
       first(activity_type ORDER BY ms DESC, activity_type) AS main_activity,
       max(ms) / nullif(sum(ms), 0) AS main_share
FROM (SELECT session_id, activity_type, sum(length_ms) AS ms FROM linked_segments GROUP BY ALL)
GROUP BY session_id
