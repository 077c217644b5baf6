-- uses: session_timelines
SELECT * FROM session_timelines
