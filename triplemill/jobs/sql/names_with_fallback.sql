-- uses: statements, titles
SELECT id, name, ['title', 'name_en', 'label_en', 'other'][preference] AS source
FROM (
    SELECT id, arg_min(title, pos) AS name, 1 AS preference, min(pos) AS pos FROM titles GROUP BY id
    UNION ALL
    SELECT subject, decoded, CASE WHEN lang IS DISTINCT FROM 'en' THEN 4 WHEN local_predicate THEN 2 ELSE 3 END, pos
    FROM statements
    WHERE p IN ('<http://rdf.graph.example/ns/type.object.name>', '<http://vocab.example/rdf-schema#label>')
      AND local_subject AND kind = 'literal'
)
WHERE name <> '' QUALIFY row_number() OVER (PARTITION BY id ORDER BY preference, pos) = 1
