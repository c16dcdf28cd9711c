SELECT 'people' AS file, count(*) AS "rows" FROM people_facts
UNION ALL SELECT 'locations', count(*) FROM location_facts
UNION ALL SELECT 'events', count(*) FROM event_facts
