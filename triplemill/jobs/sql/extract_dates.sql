-- uses: statements, rules
SELECT pos, raw AS date, subject, predicate FROM statements
WHERE kind = 'literal' AND p IN (SELECT term FROM rules WHERE list_name = 'dates')
