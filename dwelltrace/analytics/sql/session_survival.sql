-- uses: session_summary
SELECT *, product(1 - ended / at_risk) OVER (ORDER BY duration_s) AS survival
FROM (SELECT (end_ms - start_ms) // 1000 AS duration_s,
             (sum(count(*)) OVER (ORDER BY duration_s DESC))::BIGINT AS at_risk,
             count(*) FILTER (status = 'end') AS ended,
             count(*) FILTER (status <> 'end') AS censored
      FROM session_summary
      GROUP BY duration_s)
