-- uses: titles
SELECT id, name, list_sort(list(DISTINCT title)) AS other_titles
FROM (SELECT *, arg_min(title, pos) OVER (PARTITION BY id) AS name FROM titles)
WHERE title <> name GROUP BY id, name
