-- uses: people_pairs
WITH RECURSIVE steps AS (
    SELECT subject AS child, object AS parent FROM people_pairs WHERE predicate = 'people.person.parents'
    UNION SELECT object, subject FROM people_pairs WHERE predicate = 'people.person.children'
), reached(person, ancestor, depth) USING KEY (person, ancestor) AS (
    SELECT child, parent, 1 FROM steps
    UNION ALL
    SELECT r.person, parent, r.depth + 1 FROM reached r JOIN steps ON child = r.ancestor
    WHERE NOT EXISTS (SELECT 1 FROM recurring.reached k WHERE k.person = r.person AND k.ancestor = parent)
)
SELECT person, count(*) FILTER (ancestor <> person) AS ancestors,
       coalesce(max(depth) FILTER (ancestor <> person), 0) AS generations, bool_or(ancestor = person) AS own_ancestor
FROM reached GROUP BY person
