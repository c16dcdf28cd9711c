-- uses: filtered
SELECT pos, subject, predicate, object FROM filtered WHERE local_subject AND local_predicate AND kind = 'entity'
