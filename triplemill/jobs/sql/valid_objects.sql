-- uses: statements
SELECT pos, o FROM statements WHERE kind <> 'invalid'
