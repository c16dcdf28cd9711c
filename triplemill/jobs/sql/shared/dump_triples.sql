SELECT pos, shard, line, fields[1] AS s, fields[2] AS p, fields[3] AS o
FROM (SELECT *, string_split(line, chr(9)) AS fields FROM dump_lines)
WHERE len(fields) >= 3
