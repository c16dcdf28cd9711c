-- uses: selected_facts, names
SELECT list_name, english, kind, nullif(subject, '') AS subject, nullif(predicate, '') AS predicate,
       nullif(if(kind = 'literal', left(object, 65536), object), '') AS object,
       nullif(a.name, '') AS subject_name, nullif(b.name, '') AS object_name
FROM selected_facts
LEFT JOIN names a ON a.id = subject
LEFT JOIN names b ON b.id = entity
