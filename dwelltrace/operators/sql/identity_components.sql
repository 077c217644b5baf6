WITH RECURSIVE members AS (
    SELECT DISTINCT session_id, user_id FROM activity_events WHERE user_id <> ''
), links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other
    FROM members AS a JOIN members AS b USING (session_id)
    WHERE session_id <> ''
), reached(user_id, other) AS (
    SELECT user_id, user_id FROM members
    UNION
    SELECT reached.user_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT user_id, min(other) AS identity_id, count(*) AS identity_size
FROM reached
GROUP BY user_id
