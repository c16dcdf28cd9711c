-- uses: credits, collaborations
WITH RECURSIVE weights AS (
    SELECT person, other, shared FROM collaborations UNION SELECT person, person, 1 FROM credits
), labels(iteration, id, label) AS (
    SELECT DISTINCT 0, person, person FROM credits
    UNION ALL
    SELECT iteration + 1, person, first(label ORDER BY votes DESC, label)
    FROM (SELECT iteration, person, label, sum(shared) AS votes FROM labels JOIN weights ON other = id GROUP BY ALL)
    WHERE iteration < 10 GROUP BY iteration, person
)
SELECT id AS person, label AS community, count(*) OVER (PARTITION BY label) AS members FROM labels WHERE iteration = 10
