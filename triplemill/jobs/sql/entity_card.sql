-- uses: facts
SELECT file, row_number() OVER (PARTITION BY file ORDER BY predicate, object, subject_name, object_name)::INT AS rank,
       predicate, object, subject_name, object_name
FROM (SELECT * REPLACE (left(object, 60) AS object) FROM facts)
WHERE subject = if(file = 'people', 'm.0e01', 'm.0e02') QUALIFY rank <= 15
