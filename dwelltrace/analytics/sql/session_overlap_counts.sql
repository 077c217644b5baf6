-- uses: overlapping_sessions
SELECT session_id, user_id, count(*) AS parallel_sessions
FROM (SELECT unnest([session_a, session_b]) AS session_id, user_id FROM overlapping_sessions)
GROUP BY session_id, user_id
