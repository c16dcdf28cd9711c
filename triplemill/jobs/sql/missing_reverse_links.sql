-- uses: links
WITH reverses AS (
    SELECT subject AS property, object AS opposite FROM links WHERE predicate = 'type.property.reverse_property'
    UNION SELECT object, subject FROM links WHERE predicate = 'type.property.reverse_property'
)
SELECT links.object AS subject, opposite AS predicate, links.subject AS object
FROM links JOIN reverses ON links.predicate = property
EXCEPT SELECT subject, predicate, object FROM links
