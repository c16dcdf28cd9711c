-- uses: next_triples, rules
WITH uris AS (
    SELECT p AS uri, 'dump' AS origin FROM next_triples
    UNION ALL SELECT rule, 'rules' FROM rules
    UNION ALL SELECT unnest(['http://rdf.graph.example/ns/', 'http://rdf.graph.example/key/wiki.en_title']), 'settings'
)
SELECT regexp_replace(regexp_replace(uri, '^<', ''), '[^/#]*$', '') AS namespace,
       CASE WHEN bool_and(origin = 'dump') THEN 'unknown'
            WHEN bool_and(origin <> 'dump') THEN 'missing'
            ELSE 'ok' END AS status,
       count(*) FILTER (origin = 'dump') AS triples,
       count(DISTINCT uri) FILTER (origin = 'dump') AS predicates,
       count(*) FILTER (origin = 'rules') AS rules
FROM uris
GROUP BY namespace
