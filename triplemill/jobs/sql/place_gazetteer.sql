-- uses: positions
SELECT subject AS place, min(subject_name) AS name, min(latitude) AS latitude, min(longitude) AS longitude,
       list_sort(list_distinct(list(if(predicate = 'location.location.containedby', object, NULL)))) AS contained_by
FROM location_facts LEFT JOIN positions ON positions.place = subject WHERE subject IS NOT NULL
GROUP BY subject HAVING bool_or(starts_with(predicate, 'location.location.'))
