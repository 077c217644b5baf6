-- uses: validated_messages
SELECT seq, topic, msg_value, reject_reason
FROM validated_messages
WHERE reject_reason IS NOT NULL
