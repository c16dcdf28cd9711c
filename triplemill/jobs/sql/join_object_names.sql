-- uses: statements, titles
SELECT pos, entity AS object_id, object_name
FROM statements LEFT JOIN (SELECT id, arg_min(title, pos) AS object_name FROM titles GROUP BY id) ON id = entity
