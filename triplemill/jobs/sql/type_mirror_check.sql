-- uses: statements, links
SELECT entity, type_id, bool_or(way = 1) AS has_object_type, bool_or(way = 2) AS has_instance,
       bool_or(way = 3) AS has_rdf_type
FROM (
    SELECT subject AS entity, object AS type_id, 1 AS way FROM links WHERE predicate = 'type.object.type'
    UNION SELECT object, subject, 2 FROM links WHERE predicate = 'type.type.instance'
    UNION SELECT subject, object, 3 FROM statements
    WHERE p = '<http://vocab.example/rdf-syntax-ns#type>' AND local_subject AND kind = 'entity'
)
GROUP BY entity, type_id HAVING count(*) < 3
