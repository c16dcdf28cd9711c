-- uses: statements
SELECT pos, left(text, 65536) AS object, length(text) > 65536 AS truncated
FROM (SELECT pos, object AS text FROM statements WHERE kind = 'literal')
