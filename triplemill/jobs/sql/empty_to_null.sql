-- uses: statements
SELECT pos, nullif(subject, '') AS subject, nullif(predicate, '') AS predicate,
       nullif(coalesce(raw, object), '') AS object
FROM statements
