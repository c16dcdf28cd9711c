-- uses: filtered_links, names
SELECT object AS id, name || ' (' || replace(string_split(predicate, '.')[-1], '_', ' ') || ')' AS name,
       subject AS owner, predicate
FROM filtered_links JOIN names ON names.id = subject
WHERE names.name <> '' AND object NOT IN (SELECT id FROM names WHERE name <> '')
QUALIFY row_number() OVER (PARTITION BY object ORDER BY pos) = 1
