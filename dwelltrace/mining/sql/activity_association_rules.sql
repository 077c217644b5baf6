WITH members AS (
    SELECT DISTINCT session_id, activity_type AS item FROM activity_events
), total AS (
    SELECT count(DISTINCT session_id) AS sessions FROM members
), antecedents AS (
    SELECT *, count(*) OVER (PARTITION BY antecedent_1, antecedent_2) AS holders
    FROM (SELECT session_id, item AS antecedent_1, NULL AS antecedent_2 FROM members
          UNION ALL
          SELECT session_id, a.item, b.item
          FROM members AS a JOIN members AS b USING (session_id)
          WHERE a.item < b.item)
), consequents AS (
    SELECT *, count(*) OVER (PARTITION BY item) / (SELECT sessions FROM total) AS share FROM members
)
SELECT antecedent_1, antecedent_2, item AS consequent, count(*) AS session_count,
       count(*) / holders AS confidence, count(*) / holders / share AS lift
FROM antecedents JOIN consequents USING (session_id)
WHERE item <> antecedent_1 AND item IS DISTINCT FROM antecedent_2
GROUP BY antecedent_1, antecedent_2, item, holders, share
HAVING count(*) * 100 >= (SELECT sessions FROM total) AND count(*) * 2 >= holders
