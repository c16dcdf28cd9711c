-- uses: facts
SELECT file, row_number() OVER (PARTITION BY file ORDER BY n DESC, predicate)::INT AS rank, predicate, n
FROM (SELECT file, predicate, count(*) AS n FROM facts GROUP BY ALL) QUALIFY rank <= 15
