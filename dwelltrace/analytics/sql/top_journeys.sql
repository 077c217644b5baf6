-- uses: activity_segments
SELECT row_number() OVER (ORDER BY count(*) DESC, journey) AS rank_no, journey,
       count(*) AS session_count, count(*) / sum(count(*)) OVER () AS session_share,
       avg(duration_ms) AS mean_duration_ms
FROM (SELECT string_agg(activity_type, ' > ' ORDER BY segment_no) AS journey,
             max(end_ms) - min(start_ms) AS duration_ms
      FROM activity_segments
      GROUP BY session_id)
GROUP BY journey
QUALIFY rank_no <= 100
