SELECT *, fields[1] AS s, fields[2] AS p, fields[3] AS o,
       coalesce(op IN ('add', 'delete') AND changed_at IS NOT NULL AND len(fields) >= 3, false) AS usable
FROM (SELECT DISTINCT *, string_split(line, chr(9)) AS fields FROM dump_patches)
