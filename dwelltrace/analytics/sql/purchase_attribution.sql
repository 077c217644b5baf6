-- uses: linked_segments
WITH touches AS (
    SELECT t.session_id, t.segment_no, t.activity_type, t.length_ms, p.segment_no AS conversion
    FROM (SELECT * FROM linked_segments WHERE activity_type <> 'purchase') AS t
    ASOF JOIN (SELECT * FROM linked_segments WHERE activity_type = 'purchase') AS p
      ON p.session_id = t.session_id AND p.segment_no > t.segment_no
)
SELECT activity_type, count(*) AS touch_count, count(*) FILTER (is_first) AS first_touch,
       count(*) FILTER (is_last) AS last_touch, sum(share) AS time_credit
FROM (SELECT activity_type, segment_no = min(segment_no) OVER w AS is_first,
             segment_no = max(segment_no) OVER w AS is_last,
             coalesce(length_ms / nullif(sum(length_ms) OVER w, 0), 1 / count(*) OVER w) AS share
      FROM touches
      WINDOW w AS (PARTITION BY session_id, conversion))
GROUP BY activity_type
