-- uses: statements, links
WITH types AS (
    SELECT subject AS id, object AS type_id FROM links WHERE predicate = 'type.object.type'
), expected AS (
    SELECT subject AS property, object AS type_id FROM links WHERE predicate = 'type.property.expected_type'
), own AS (
    SELECT * FROM statements WHERE local_subject AND local_predicate
)
SELECT subject, predicate, 'multiple_values' AS problem, count(DISTINCT o) AS n
FROM own WHERE predicate IN (SELECT subject FROM own WHERE predicate = 'type.property.unique' AND raw = 'true')
GROUP BY subject, predicate HAVING n > 1
UNION ALL
SELECT subject, predicate, 'wrong_type', count(DISTINCT object)
FROM links
WHERE predicate IN (SELECT property FROM expected) AND object IN (SELECT id FROM types)
  AND NOT EXISTS (SELECT 1 FROM types JOIN expected USING (type_id) WHERE id = object AND property = predicate)
GROUP BY subject, predicate
