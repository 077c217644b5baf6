-- uses: message_fields
SELECT topic, field_name, json_type, count(*) AS message_count,
       min(received_ms) AS first_received_ms, max(received_ms) AS last_received_ms,
       field_name IN ('userId', 'sessionId', 'activityType', 'timestamp') AS is_known
FROM message_fields
GROUP BY topic, field_name, json_type
