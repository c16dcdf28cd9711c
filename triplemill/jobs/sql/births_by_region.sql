-- uses: people_pairs, place_pairs
WITH RECURSIVE born(person, place, here) AS (
    SELECT subject, object, true FROM people_pairs WHERE predicate = 'people.person.place_of_birth'
    UNION
    SELECT person, object, false FROM born JOIN place_pairs ON subject = place
    WHERE predicate = 'location.location.containedby'
)
SELECT place, (SELECT min(subject_name) FROM location_facts WHERE subject = place) AS name,
       count(*) FILTER (here) AS born_here, count(DISTINCT person) AS born_within
FROM born GROUP BY place
