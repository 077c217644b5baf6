SELECT session_id, user_id, start_ms, end_ms,
       CASE WHEN 1740960030000 - end_ms > 60000 THEN 'end' ELSE status END AS status,
       1740960030000 - end_ms > 86400000 AS archived,
       CASE WHEN archived THEN epoch_ms(end_ms)::DATE END AS archive_day,
       (SELECT count(*) FROM stored_segments AS g WHERE g.session_id = s.session_id)
           AS segment_count
FROM stored_sessions AS s
