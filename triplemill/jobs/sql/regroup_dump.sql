-- uses: triples
SELECT row_number() OVER (ORDER BY min(block_start), min(pos)) AS line_no,
       concat_ws(chr(9), s, p, o, '.') AS line, count(*) AS copies
FROM (SELECT pos, s, p, o, min(pos) OVER (PARTITION BY s) AS block_start FROM triples)
GROUP BY s, p, o
