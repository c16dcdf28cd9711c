-- uses: triples
SELECT pos, s, p, o FROM triples
