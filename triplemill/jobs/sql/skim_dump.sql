-- uses: triples, rules
SELECT pos, line FROM triples WHERE p IN (SELECT term FROM rules WHERE list_name = 'skim')
