SELECT row_number() OVER (ORDER BY pos) AS hit_no, line
FROM dump_lines WHERE contains(line, 'http://rdf.graph.example/ns/time.event.start_date')
