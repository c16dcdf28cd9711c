-- uses: triples, rules
SELECT pos, s, p, o FROM triples
WHERE EXISTS (SELECT 1 FROM rules WHERE list_name = 'people' AND starts_with(p, '<' || rule))
