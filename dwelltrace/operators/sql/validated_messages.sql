-- Every message with its decoded fields and, if it is invalid, the first check that it fails.
-- uses: message_fields
SELECT m.*, s.field_text AS session_id, u.field_text AS user_id, a.field_text AS activity_type,
       TRY_CAST(t.field_text AS BIGINT) AS ts_ms,
       CASE WHEN (json_valid(msg_value) AND regexp_matches(msg_value, '^\s*\{')) IS NOT TRUE
                 THEN 'malformed'
            WHEN s.json_type IS DISTINCT FROM 'string' THEN 'bad_session_id'
            WHEN u.json_type NOT IN ('string', 'null') THEN 'bad_user_id'
            WHEN a.json_type IS DISTINCT FROM 'string' THEN 'bad_activity_type'
            WHEN t.json_type IS DISTINCT FROM 'integer' THEN 'bad_timestamp' END AS reject_reason
FROM activity_messages AS m
LEFT JOIN message_fields AS s ON s.seq = m.seq AND s.field_name = 'sessionId'
LEFT JOIN message_fields AS u ON u.seq = m.seq AND u.field_name = 'userId'
LEFT JOIN message_fields AS a ON a.seq = m.seq AND a.field_name = 'activityType'
LEFT JOIN message_fields AS t ON t.seq = m.seq AND t.field_name = 'timestamp'
