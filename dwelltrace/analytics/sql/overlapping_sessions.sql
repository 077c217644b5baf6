-- uses: session_summary
SELECT a.session_id AS session_a, b.session_id AS session_b, user_id,
       greatest(a.start_ms, b.start_ms) AS overlap_start_ms,
       least(a.end_ms, b.end_ms) - overlap_start_ms AS overlap_ms
FROM session_summary AS a JOIN session_summary AS b USING (user_id)
WHERE a.session_id < b.session_id AND overlap_ms > 0
