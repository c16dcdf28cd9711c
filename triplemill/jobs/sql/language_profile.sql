-- uses: statements
SELECT lang, count(*) AS literals, count(DISTINCT s) AS subjects,
       count(DISTINCT (s, p)) FILTER (survives IS NULL) AS lost_properties
FROM statements
LEFT JOIN (
    SELECT DISTINCT s, p, true AS survives FROM statements WHERE kind = 'literal' AND (lang IS NULL OR lang = 'en')
) USING (s, p)
WHERE kind = 'literal'
GROUP BY lang
