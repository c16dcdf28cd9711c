-- uses: titles
SELECT id, name, base_name, count(*) OVER (PARTITION BY base_name) AS namesakes
FROM (
    SELECT id, arg_min(title, pos) AS name, lower(regexp_replace(name, ' \([^()]*\)$', '')) AS base_name
    FROM titles GROUP BY id
)
WHERE base_name <> '' QUALIFY namesakes > 1
