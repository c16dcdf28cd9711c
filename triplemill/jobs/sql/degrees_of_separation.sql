-- uses: collaborations
WITH RECURSIVE reached(person, degrees, via) USING KEY (person) AS (
    SELECT 'm.0e01', 0, NULL::VARCHAR
    UNION ALL
    SELECT other, min(degrees) + 1, min(person) FROM reached JOIN collaborations USING (person)
    WHERE other NOT IN (SELECT person FROM recurring.reached) GROUP BY other
)
SELECT * FROM reached
