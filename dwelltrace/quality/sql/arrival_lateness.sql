SELECT epoch_ms(received_ms)::DATE AS arrival_day, count(*) AS event_count,
       count(*) FILTER (delay_ms > 60000) AS stale_count,
       count(*) FILTER (delay_ms < 0) AS future_count,
       count(*) FILTER (ts_ms < latest_ms) AS out_of_order_count,
       list(delay_ms ORDER BY delay_ms)[(50 * count(*) + 99) // 100] AS p50_delay_ms,
       list(delay_ms ORDER BY delay_ms)[(99 * count(*) + 99) // 100] AS p99_delay_ms,
       max(delay_ms) AS max_delay_ms
FROM (SELECT *, received_ms - ts_ms AS delay_ms,
             max(ts_ms) OVER (PARTITION BY session_id ORDER BY seq) AS latest_ms
      FROM activity_events)
GROUP BY arrival_day
