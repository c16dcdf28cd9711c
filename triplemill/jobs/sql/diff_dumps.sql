-- uses: dump_triples, next_triples
SELECT 'add' AS op, * FROM (SELECT s, p, o FROM next_triples EXCEPT SELECT s, p, o FROM dump_triples)
UNION ALL
SELECT 'delete', * FROM (SELECT s, p, o FROM dump_triples EXCEPT SELECT s, p, o FROM next_triples)
