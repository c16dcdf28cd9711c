-- uses: statements
SELECT pos, object FROM statements WHERE kind = 'literal'
