SELECT pos, regexp_replace(replace(line, 'http://rdf.graph.example/ns', ''), '[ \t\n\v\f\r]+\.$', '') AS compact
FROM dump_lines WHERE contains(line, 'http://rdf.graph.example/ns/event.disaster.type_of_disaster')
