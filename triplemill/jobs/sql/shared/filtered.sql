-- uses: statements, rules
SELECT * FROM statements WHERE p NOT IN (SELECT term FROM rules WHERE list_name = 'exclude')
