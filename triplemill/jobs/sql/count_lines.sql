SELECT count(*) AS n FROM dump_lines
