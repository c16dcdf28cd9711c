-- uses: titles, filtered
SELECT id, arg_min(title, pos) AS name FROM titles WHERE pos IN (SELECT pos FROM filtered) GROUP BY id
