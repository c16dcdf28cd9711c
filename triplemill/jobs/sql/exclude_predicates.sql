-- uses: triples, rules
SELECT pos, line FROM dump_lines
WHERE pos NOT IN (SELECT pos FROM triples JOIN rules ON p = term WHERE list_name = 'exclude')
