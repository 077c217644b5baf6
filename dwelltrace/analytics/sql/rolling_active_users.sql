WITH days AS (
    SELECT DISTINCT user_id, epoch_ms(ts_ms)::DATE AS day,
           epoch_ms(min(ts_ms) OVER (PARTITION BY user_id))::DATE AS first_day
    FROM activity_events
    WHERE user_id IS NOT NULL
)
SELECT event_day, count(DISTINCT user_id) FILTER (day = event_day) AS users_1d,
       count(DISTINCT user_id) FILTER (day > event_day - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d,
       count(DISTINCT user_id) FILTER (first_day = event_day) AS new_users,
       users_1d / users_28d AS stickiness
FROM (SELECT DISTINCT day AS event_day FROM days)
JOIN days ON day BETWEEN event_day - 27 AND event_day
GROUP BY event_day
