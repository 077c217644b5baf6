SELECT c.seq, c.session_id, c.user_id, c.ts_ms AS checkout_ms, min(p.ts_ms) AS purchase_ms,
       CASE WHEN min(p.ts_ms) IS NOT NULL THEN 'purchased'
            WHEN 1743379200000 - c.ts_ms > 1800000 THEN 'abandoned' ELSE 'pending' END AS outcome
FROM (SELECT * FROM activity_events WHERE activity_type = 'checkout') AS c
LEFT JOIN (SELECT * FROM activity_events WHERE activity_type = 'purchase') AS p
  ON p.session_id = c.session_id AND (p.ts_ms, p.seq) > (c.ts_ms, c.seq)
 AND p.ts_ms - c.ts_ms <= 1800000
GROUP BY c.seq, c.session_id, c.user_id, c.ts_ms
