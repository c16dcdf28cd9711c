-- uses: statements
SELECT predicate, count(*) AS triples, count(DISTINCT (s, o)) AS statements, count(DISTINCT s) AS subjects,
       count(DISTINCT o) AS objects, max(fan_out) AS max_fan_out,
       count(*) FILTER (kind = 'entity') AS entity_objects, count(*) FILTER (kind = 'literal') AS literal_objects
FROM statements
JOIN (SELECT predicate, s, count(DISTINCT o) AS fan_out FROM statements GROUP BY ALL) USING (predicate, s)
GROUP BY predicate
