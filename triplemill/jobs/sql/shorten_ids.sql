-- uses: statements
SELECT pos, subject, predicate FROM statements
