-- uses: event_gaps
SELECT start_day,
       row_number() OVER (PARTITION BY start_day ORDER BY engaged_ms DESC, session_id) AS rank_no,
       session_id, engaged_ms, duration_ms, event_count
FROM (SELECT session_id, epoch_ms(min(ts_ms))::DATE AS start_day,
             coalesce(sum(gap_ms) FILTER (gap_ms <= 60000), 0)::BIGINT AS engaged_ms,
             max(ts_ms) - min(ts_ms) AS duration_ms, count(*) AS event_count
      FROM event_gaps
      GROUP BY session_id)
QUALIFY rank_no <= 10
