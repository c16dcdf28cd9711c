-- uses: statements
SELECT pos, o, lang FROM statements WHERE lang IS NULL OR lang = 'en'
