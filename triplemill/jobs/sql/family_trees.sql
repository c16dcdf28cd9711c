-- uses: people_pairs
WITH RECURSIVE edges AS (
    SELECT unnest([subject, object]) AS a, unnest([object, subject]) AS b FROM people_pairs
    WHERE predicate IN (
        'people.person.parents', 'people.person.children', 'people.person.spouse_s', 'people.marriage.spouse'
    )
), persons AS (
    SELECT a AS id FROM edges
    EXCEPT SELECT object FROM people_pairs WHERE predicate = 'people.person.spouse_s'
    EXCEPT SELECT subject FROM people_pairs WHERE predicate = 'people.marriage.spouse'
), labels(id, label) USING KEY (id) AS (
    SELECT id, id FROM persons
    UNION ALL
    SELECT b, min(l.label) FROM labels l JOIN edges ON a = l.id LEFT JOIN recurring.labels k ON k.id = b
    WHERE k.label IS NULL OR l.label < k.label GROUP BY b
)
SELECT id AS person, label AS family, count(*) OVER (PARTITION BY label) AS members FROM labels JOIN persons USING (id)
