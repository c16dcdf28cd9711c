-- uses: facts
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY predicate, object, subject_name, object_name)::INT AS rank,
       predicate, object, subject_name, object_name, count(*) OVER (PARTITION BY request_id) AS total_facts
FROM entity_lookups JOIN (SELECT * REPLACE (left(object, 60) AS object) FROM facts) ON subject = entity_id
QUALIFY rank <= 15
