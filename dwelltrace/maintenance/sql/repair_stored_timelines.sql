SELECT session_id, user_id, first_ms AS start_ms, last_ms AS end_ms, new_status AS status,
       first_ms <> t.start_ms OR last_ms <> t.end_ms AS bounds_fixed,
       new_status <> t.status AS status_fixed
FROM (SELECT *, least(start_ms, list_min([s.start_ms FOR s IN segments])) AS first_ms,
             greatest(end_ms, list_max([s.end_ms FOR s IN segments])) AS last_ms,
             CASE WHEN 1740355200000 - last_ms > 60000 THEN 'end' ELSE status END AS new_status
      FROM stored_timelines) AS t
