-- uses: facts
WITH grams AS (
    SELECT DISTINCT name, substr(name, unnest(range(1, length(name) - 1)), 3) AS gram
    FROM (SELECT DISTINCT lower(subject_name) AS name FROM facts)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS size FROM grams
)
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b USING (gram) WHERE a.name < b.name
GROUP BY a.name, b.name, a.size, b.size HAVING similarity >= 0.8
