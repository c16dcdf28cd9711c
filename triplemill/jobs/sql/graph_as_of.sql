-- uses: triples, patches
WITH decided AS (
    SELECT s, p, o, last(op ORDER BY changed_at, patch_id) AS op
    FROM patches WHERE usable AND changed_at <= TIMESTAMP '2024-03-15 00:00:00' GROUP BY s, p, o
)
SELECT s, p, o FROM triples LEFT JOIN decided USING (s, p, o) WHERE op IS DISTINCT FROM 'delete'
UNION ALL
(SELECT s, p, o FROM decided WHERE op = 'add' EXCEPT SELECT s, p, o FROM triples)
