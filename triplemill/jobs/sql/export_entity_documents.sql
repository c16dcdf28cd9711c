-- uses: facts
WITH paged AS (
    SELECT *, ((row_number() OVER (PARTITION BY subject ORDER BY predicate, object) + 199) // 200)::INT AS page
    FROM (SELECT DISTINCT subject, predicate, object FROM facts WHERE subject IS NOT NULL AND object IS NOT NULL)
)
SELECT subject, page, name, list({'predicate': predicate, 'object': object} ORDER BY predicate, object) AS facts
FROM paged JOIN (SELECT subject, min(subject_name) AS name FROM facts GROUP BY subject) USING (subject)
GROUP BY subject, page, name
