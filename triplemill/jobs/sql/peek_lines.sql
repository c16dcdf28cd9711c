SELECT row_number() OVER (ORDER BY pos) AS line_no, line FROM dump_lines QUALIFY line_no BETWEEN 3000 AND 3025
