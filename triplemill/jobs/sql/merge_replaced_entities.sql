-- uses: triples, redirects
WITH retired AS (
    SELECT '<http://rdf.graph.example/ns/' || id || '>' AS old_term,
           '<http://rdf.graph.example/ns/' || current_id || '>' AS new_term
    FROM redirects WHERE current_id IS NOT NULL
), marked AS (
    SELECT *, p <> '<http://rdf.graph.example/ns/common.topic.replaced_by>' AS movable FROM triples
), moved AS (
    SELECT pos, coalesce(a.new_term, s) AS s, p, coalesce(b.new_term, o) AS o,
           coalesce(a.new_term, b.new_term) IS NOT NULL AS changed
    FROM marked
    LEFT JOIN retired a ON a.old_term = if(movable, s, NULL)
    LEFT JOIN retired b ON b.old_term = if(movable, o, NULL)
)
SELECT s, p, o, min(pos) AS pos, count(*) AS copies, bool_and(changed) AS inherited FROM moved GROUP BY s, p, o
