WITH checked AS (
    SELECT *, CASE WHEN ts_ms <= 0 THEN 'unset'
                   WHEN ts_ms BETWEEN received_ms // 1000 - 365 * 86400
                                  AND (received_ms + 5000) // 1000 THEN 'seconds' END AS fault
    FROM activity_events
), leads AS (
    SELECT *, ts_ms - received_ms AS lead_ms,
           quantile_disc(ts_ms - received_ms, 0.5) OVER (PARTITION BY session_id, fault) AS median_ms
    FROM checked
), judged AS (
    SELECT *, max(lead_ms) FILTER (lead_ms <= median_ms + 5000) OVER alike AS offset_ms,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN min(lead_ms) OVER alike > 5000 AND lead_ms <= median_ms + 5000 THEN 'fast_clock'
                WHEN lead_ms > 5000 THEN 'future' END AS correction
    FROM leads
    WINDOW alike AS (PARTITION BY session_id, fault)
)
SELECT seq, session_id, user_id, activity_type,
       CASE WHEN correction IS NULL THEN ts_ms
            WHEN correction = 'seconds' THEN ts_ms * 1000
            WHEN correction = 'fast_clock' THEN ts_ms - offset_ms
            ELSE received_ms END AS ts_ms,
       received_ms, batch_id, judged.ts_ms AS sent_ms, correction
FROM judged
