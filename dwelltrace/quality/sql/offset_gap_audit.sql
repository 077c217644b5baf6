SELECT topic, shard_no, lag(offset_no) OVER w + 1 AS first_missing, offset_no - 1 AS last_missing,
       offset_no - lag(offset_no) OVER w - 1 AS missing_count,
       lag(min(received_ms)) OVER w AS before_ms, min(received_ms) AS after_ms
FROM activity_messages
GROUP BY topic, shard_no, offset_no
WINDOW w AS (PARTITION BY topic, shard_no ORDER BY offset_no)
QUALIFY missing_count > 0
