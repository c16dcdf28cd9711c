-- uses: dump_triples
SELECT * FROM dump_triples
