-- uses: people_pairs
SELECT DISTINCT subject AS person, object AS film FROM people_pairs
WHERE predicate IN ('film.actor.film', 'film.director.film', 'film.producer.film', 'film.writer.film')
