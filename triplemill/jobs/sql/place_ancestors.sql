-- uses: place_pairs
WITH RECURSIVE steps AS (
    SELECT subject AS child, object AS parent FROM place_pairs WHERE predicate = 'location.location.containedby'
    UNION SELECT object, subject FROM place_pairs WHERE predicate = 'location.location.contains'
), reached(place, ancestor, depth) USING KEY (place, ancestor) AS (
    SELECT child, parent, 1 FROM steps
    UNION ALL
    SELECT r.place, parent, r.depth + 1 FROM reached r JOIN steps ON child = r.ancestor
    WHERE NOT EXISTS (SELECT 1 FROM recurring.reached k WHERE k.place = r.place AND k.ancestor = parent)
)
SELECT * FROM reached
