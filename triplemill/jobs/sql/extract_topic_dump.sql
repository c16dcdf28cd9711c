-- uses: links, titles, filtered, filtered_links
WITH RECURSIVE typings AS (
    SELECT subject AS id, object AS type_id FROM links WHERE predicate = 'type.object.type'
), topics AS (
    SELECT id FROM typings UNION SELECT id FROM titles
), core(id, role) AS (
    SELECT id, 'seed' FROM typings WHERE type_id IN ('film.actor', 'film.film')
    UNION
    SELECT object, 'node' FROM core JOIN filtered_links ON subject = id WHERE object NOT IN (SELECT id FROM topics)
), mentioned AS (
    SELECT object AS id FROM core JOIN filtered_links ON subject = id
)
SELECT pos, coalesce(role, 'border') AS role, line
FROM filtered JOIN dump_lines USING (pos) LEFT JOIN core ON id = subject
WHERE local_subject
  AND (role IS NOT NULL OR subject IN (SELECT id FROM mentioned) AND pos IN (SELECT pos FROM titles))
