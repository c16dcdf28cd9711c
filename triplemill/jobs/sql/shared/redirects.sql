-- uses: links
WITH RECURSIVE successors AS (
    SELECT subject AS id, arg_min(object, pos) AS successor FROM links
    WHERE predicate = 'common.topic.replaced_by' GROUP BY subject
), resolved(id, current_id, hops) AS (
    SELECT id, successor, 1 FROM successors WHERE successor NOT IN (SELECT id FROM successors)
    UNION ALL
    SELECT s.id, current_id, hops + 1 FROM resolved r JOIN successors s ON s.successor = r.id
)
SELECT id, current_id, hops FROM successors LEFT JOIN resolved USING (id)
