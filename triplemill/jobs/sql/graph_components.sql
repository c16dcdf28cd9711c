-- uses: filtered_links
WITH RECURSIVE edges AS (
    SELECT DISTINCT unnest([subject, object]) AS a, unnest([object, subject]) AS b FROM filtered_links
), labels(id, label) USING KEY (id) AS (
    SELECT DISTINCT a, a FROM edges
    UNION ALL
    SELECT b, min(l.label) FROM labels l JOIN edges ON a = l.id JOIN recurring.labels k ON k.id = b
    WHERE l.label < k.label GROUP BY b
)
SELECT label AS component, count(DISTINCT id) AS entities, count(subject) AS links
FROM labels LEFT JOIN (SELECT DISTINCT subject, predicate, object FROM filtered_links) ON subject = id GROUP BY label
