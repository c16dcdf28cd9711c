-- uses: statements
SELECT pos, nullif(subject, '') AS subject, nullif(predicate, '') AS predicate, kind AS object_kind,
       nullif(if(kind = 'literal', left(statements.object, 65536), statements.object), '') AS object,
       nullif(lang, '') AS lang, nullif(datatype, '') AS datatype,
       kind = 'literal' AND length(statements.object) > 65536 AS truncated
FROM statements
