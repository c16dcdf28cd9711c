SELECT subject, min(subject_name) AS name,
       min(object) FILTER (predicate = 'people.person.date_of_birth') AS birth_date,
       min(object) FILTER (predicate = 'people.deceased_person.date_of_death') AS death_date,
       min(object) FILTER (predicate = 'people.person.gender') AS gender,
       min(object) FILTER (predicate = 'people.person.place_of_birth') AS birth_place,
       list_sort(list_distinct(list(if(predicate = 'people.person.nationality', object, NULL)))) AS nationalities,
       list_sort(list_distinct(list(if(predicate = 'people.person.profession', object, NULL)))) AS professions
FROM people_facts WHERE subject IS NOT NULL
GROUP BY subject HAVING bool_or(starts_with(predicate, 'people.person.'))
