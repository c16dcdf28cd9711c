SELECT pos, line FROM dump_lines WHERE contains(line, '<http://rdf.graph.example/ns/m.0a01>')
