WITH counts AS (
    SELECT epoch_ms(received_ms)::DATE AS day, activity_type, count(*) AS n
    FROM activity_events
    GROUP BY ALL
), compared AS (
    SELECT d.day, activity_type, coalesce(sum(n) FILTER (c.day = d.day), 0) AS today,
           coalesce(sum(n) FILTER (c.day < d.day), 0) AS before
    FROM (SELECT DISTINCT day FROM counts) AS d
    JOIN counts AS c ON c.day BETWEEN d.day - 7 AND d.day
    GROUP BY d.day, activity_type
), totals AS (
    SELECT *, sum(today) OVER (PARTITION BY day) AS n, sum(before) OVER (PARTITION BY day) AS base
    FROM compared
)
SELECT day AS arrival_day, n::BIGINT AS event_count, base::BIGINT AS baseline_count,
       sum(abs(today / n - before / nullif(base, 0))) / 2 AS drift,
       CASE WHEN base > 0
            THEN first(activity_type ORDER BY today * base - before * n DESC, activity_type)
            END AS top_riser,
       CASE WHEN base > 0 THEN count(*) FILTER (before = 0) END AS new_activities
FROM totals
GROUP BY day, n, base
