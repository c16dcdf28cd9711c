-- uses: filtered_links
WITH RECURSIVE edges AS (
    SELECT DISTINCT subject, object FROM filtered_links WHERE subject <> object
), nodes AS (
    SELECT id, count(*) FILTER (incoming) AS in_degree, count(*) FILTER (NOT incoming) AS out_degree,
           count(*) OVER () AS n
    FROM (SELECT unnest([subject, object]) AS id, unnest([false, true]) AS incoming FROM edges) GROUP BY id
), scores(iteration, id, score, in_degree, out_degree, n) AS (
    SELECT 0, id, 1 / n, in_degree, out_degree, n FROM nodes
    UNION ALL
    SELECT iteration + 1, id, 0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(out_degree = 0, score, 0)) OVER () / n),
           in_degree, out_degree, n
    FROM scores LEFT JOIN (
        SELECT object, sum(score / out_degree) AS inflow FROM scores JOIN edges ON subject = id GROUP BY object
    ) ON object = id
    WHERE iteration < 20
)
SELECT id, score, in_degree, out_degree FROM scores WHERE iteration = 20
