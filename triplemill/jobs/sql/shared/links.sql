-- uses: statements
SELECT pos, subject, predicate, object FROM statements WHERE local_subject AND local_predicate AND kind = 'entity'
