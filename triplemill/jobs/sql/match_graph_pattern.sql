-- uses: links, titles
WITH acted AS (SELECT subject AS actor, object AS film FROM links WHERE predicate = 'film.actor.film'),
directed AS (SELECT subject AS director, object AS film FROM links WHERE predicate = 'film.director.film'),
nationals AS (SELECT subject AS person, object AS country FROM links WHERE predicate = 'people.person.nationality'),
parents AS (SELECT subject AS actor, object AS director FROM links WHERE predicate = 'people.person.parents'),
genres AS (SELECT subject AS film, object AS genre FROM links WHERE predicate = 'film.film.genre'),
film_names AS (SELECT id AS film, nullif(arg_min(title, pos), '') AS film_name FROM titles GROUP BY id)
SELECT DISTINCT actor, director, film, country, genre, film_name
FROM acted
JOIN directed USING (film)
JOIN nationals AS actors(actor, country) USING (actor)
JOIN nationals AS directors(director, country) USING (director, country)
ANTI JOIN parents USING (actor, director)
LEFT JOIN genres USING (film)
LEFT JOIN film_names USING (film)
WHERE actor <> director
