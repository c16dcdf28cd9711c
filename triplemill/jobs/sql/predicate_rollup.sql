-- uses: statements
SELECT (3 - bit_count(grouping(domain, type_name, property)))::INT AS level, domain, type_name, property,
       count(*) AS triples, count(DISTINCT s) AS subjects
FROM (
    SELECT s, unnest(regexp_extract(predicate, '(?s)^(.*)\.([^.]*)\.([^.]*)$', ['domain', 'type_name', 'property']))
    FROM statements WHERE local_predicate AND predicate LIKE '%.%.%'
)
GROUP BY ROLLUP (domain, type_name, property)
