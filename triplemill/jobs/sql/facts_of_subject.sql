SELECT pos, line FROM dump_lines WHERE starts_with(line, '<http://rdf.graph.example/ns/m.0a00>')
