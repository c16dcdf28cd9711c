SELECT 'people' AS file, * FROM people_facts
UNION ALL SELECT 'locations', * FROM location_facts
