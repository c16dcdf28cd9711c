SELECT DISTINCT subject, predicate, object FROM location_facts WHERE subject IS NOT NULL AND object IS NOT NULL
