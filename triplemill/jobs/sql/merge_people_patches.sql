-- uses: patched_triples as triples, people
SELECT * FROM people
