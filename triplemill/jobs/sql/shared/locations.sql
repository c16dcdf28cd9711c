-- uses: named_facts
SELECT subject, predicate, object, subject_name, object_name
FROM named_facts WHERE list_name = 'locations' AND english
