-- uses: linked_segments
SELECT activity_type, count(*) AS segment_count, count(*) FILTER (segment_no = 1) AS entries,
       count(*) FILTER (next_activity IS NULL) AS exits,
       count(*) FILTER (segment_no = 1 AND next_activity IS NULL) AS bounces,
       count(*) FILTER (next_activity = 'end') AS before_marker, exits / count(*) AS exit_rate
FROM linked_segments
GROUP BY activity_type
