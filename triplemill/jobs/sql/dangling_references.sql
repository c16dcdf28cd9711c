-- uses: statements, links
SELECT object AS id, count(*) AS links, count(DISTINCT subject) AS referrers, min(pos) AS first_pos
FROM links WHERE object NOT IN (SELECT subject FROM statements WHERE local_subject) GROUP BY object
