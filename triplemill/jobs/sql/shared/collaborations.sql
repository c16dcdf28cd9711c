-- uses: credits
SELECT a.person, b.person AS other, count(*) AS shared
FROM credits a JOIN credits b USING (film) WHERE a.person <> b.person GROUP BY ALL
