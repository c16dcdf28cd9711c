-- uses: people_pairs
WITH citizens AS (
    SELECT subject, object AS nationality, count(*) OVER (PARTITION BY object) AS population
    FROM people_pairs WHERE predicate = 'people.person.nationality'
), counts AS (
    SELECT nationality, object AS profession, population, count(*) AS people
    FROM citizens JOIN people_pairs USING (subject) WHERE predicate = 'people.person.profession' GROUP BY ALL
)
SELECT nationality, row_number() OVER (PARTITION BY nationality ORDER BY people DESC, profession)::INT AS rank,
       profession, people, people / population AS share
FROM counts QUALIFY rank <= 5
