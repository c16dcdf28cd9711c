-- uses: filtered_links, names
SELECT row_number() OVER (ORDER BY referrers DESC, id)::INT AS rank, *
FROM (
    SELECT object AS id, count(DISTINCT subject) AS referrers, count(*) AS links,
           first(predicate ORDER BY uses DESC, predicate) AS top_predicate
    FROM (SELECT *, count(*) OVER (PARTITION BY object, predicate) AS uses FROM filtered_links)
    WHERE object NOT IN (SELECT names.id FROM names WHERE name <> '')
    GROUP BY object
)
QUALIFY rank <= 100
