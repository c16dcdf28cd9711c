SELECT DISTINCT subject, predicate, object FROM people_facts WHERE subject IS NOT NULL AND object IS NOT NULL
