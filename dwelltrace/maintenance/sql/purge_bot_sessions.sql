-- uses: backfill_session_tables
SELECT * FROM backfill_session_tables
WHERE session_id NOT IN (SELECT session_id FROM session_labels WHERE is_bot)
