-- uses: parsed_events
SELECT subject,
       min(year) FILTER (predicate = 'people.person.date_of_birth') AS born,
       min(year) FILTER (predicate = 'people.deceased_person.date_of_death') AS died,
       min(year) FILTER (predicate = 'time.event.start_date') AS started,
       min(year) FILTER (predicate = 'time.event.end_date') AS ended
FROM parsed_events WHERE subject IS NOT NULL GROUP BY subject
