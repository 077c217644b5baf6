-- uses: validated_messages
SELECT topic, floor(received_ms / 3600000)::BIGINT * 3600000 AS hour_ms,
       count(DISTINCT seq) FILTER (reject_reason IS NULL) AS accepted,
       count(DISTINCT seq) FILTER (reject_reason IS NOT NULL) AS rejected,
       count(DISTINCT session_id) FILTER (reject_reason IS NULL) AS sessions,
       min(ts_ms) FILTER (reject_reason IS NULL) AS min_ts_ms,
       max(ts_ms) FILTER (reject_reason IS NULL) AS max_ts_ms
FROM validated_messages
WHERE topic IN ('web', 'app')
GROUP BY topic, hour_ms
