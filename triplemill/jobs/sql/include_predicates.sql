-- uses: triples, rules
SELECT pos, s, p, o FROM triples WHERE p IN (SELECT term FROM rules WHERE list_name = 'dates')
