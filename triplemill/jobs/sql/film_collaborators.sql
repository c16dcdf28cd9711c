-- uses: credits, collaborations
WITH sizes AS (SELECT person AS id, count(*) AS films FROM credits GROUP BY person)
SELECT person, row_number() OVER (PARTITION BY person ORDER BY shared DESC, other)::INT AS rank,
       other AS collaborator, shared AS shared_films, shared / (a.films + b.films - shared) AS jaccard
FROM collaborations JOIN sizes a ON a.id = person JOIN sizes b ON b.id = other QUALIFY rank <= 5
