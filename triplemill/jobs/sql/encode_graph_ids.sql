-- uses: filtered_links
WITH entities AS (
    SELECT id, row_number() OVER (ORDER BY id) - 1 AS number
    FROM (SELECT subject AS id FROM filtered_links UNION SELECT object FROM filtered_links)
)
SELECT DISTINCT a.number AS src, dense_rank() OVER (ORDER BY predicate) - 1 AS rel, b.number AS dst
FROM filtered_links JOIN entities a ON a.id = subject JOIN entities b ON b.id = object
