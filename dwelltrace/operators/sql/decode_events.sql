-- uses: validated_messages
SELECT seq, session_id, user_id, activity_type, ts_ms, received_ms
FROM validated_messages
WHERE reject_reason IS NULL
