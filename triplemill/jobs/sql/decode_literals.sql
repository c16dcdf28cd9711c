-- uses: statements
SELECT pos, decoded AS object FROM statements WHERE kind = 'literal'
