SELECT coalesce(regexp_extract_all(line, '[^ \t]+')[2], '') AS predicate, count(*) AS n FROM dump_lines GROUP BY ALL
