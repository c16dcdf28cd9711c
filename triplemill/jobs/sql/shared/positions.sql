-- uses: place_pairs
WITH coordinates AS (
    SELECT subject AS node, predicate, try_cast(min(object) AS DOUBLE) AS degrees
    FROM place_pairs GROUP BY subject, predicate
    HAVING count(*) = 1 AND regexp_full_match(min(object), '-?[0-9]+(\.[0-9]+)?')
)
SELECT g.subject AS place, arg_min(a.degrees, a.node) AS latitude, arg_min(b.degrees, b.node) AS longitude
FROM place_pairs g
JOIN coordinates a ON a.node = g.object AND a.predicate = 'location.geocode.latitude' AND abs(a.degrees) <= 90
JOIN coordinates b ON b.node = g.object AND b.predicate = 'location.geocode.longitude' AND abs(b.degrees) <= 180
WHERE g.predicate = 'location.location.geolocation'
GROUP BY g.subject
