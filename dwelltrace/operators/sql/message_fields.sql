-- The top-level fields of each distinct message that is a JSON object; the last of a key counts.
SELECT m.seq, m.topic, m.received_ms, f.key AS field_name, f.value ->> '$' AS field_text,
       CASE WHEN f.type = 'VARCHAR' THEN 'string'
            WHEN f.type IN ('BIGINT', 'UBIGINT')
                 AND TRY_CAST(f.value::VARCHAR AS BIGINT) IS NOT NULL THEN 'integer'
            WHEN f.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(f.type) END AS json_type
FROM (SELECT DISTINCT seq, topic, received_ms,
             CASE WHEN json_valid(msg_value) AND regexp_matches(msg_value, '^\s*\{')
                  THEN msg_value ELSE '{}' END AS payload
      FROM activity_messages) AS m,
     json_each(m.payload) AS f
QUALIFY row_number() OVER (PARTITION BY m.seq, f.key ORDER BY f.id DESC) = 1
