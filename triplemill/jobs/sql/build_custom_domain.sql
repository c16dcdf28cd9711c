-- uses: named_facts
SELECT subject, predicate, if(kind = 'literal', left(object, 2000), object) AS object, subject_name, object_name
FROM named_facts WHERE list_name = 'media'
