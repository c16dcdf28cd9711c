-- uses: triples
WITH classified AS (
    SELECT *,
           starts_with(s, '<http://rdf.graph.example/ns/') AS local_subject,
           starts_with(p, '<http://rdf.graph.example/ns/') AS local_predicate,
           CASE WHEN starts_with(o, '<http://rdf.graph.example/ns/') THEN 'entity'
                WHEN starts_with(o, '<') THEN 'uri'
                WHEN o LIKE '"%"%' THEN 'literal'
                WHEN starts_with(o, '"') THEN 'invalid'
                ELSE 'bare' END AS kind
    FROM triples
), annotated AS (
    SELECT *,
           if(kind = 'literal', regexp_extract(o, '(?s)^"(.*)"', 1), NULL) AS raw,
           if(kind = 'literal', string_split(o, '"')[-1], NULL) AS annotation
    FROM classified
), decoded AS (
    SELECT *,
           list_transform(
               [s, p, o, if(starts_with(annotation, '^^'), annotation[3:], NULL)],
               lambda term: if(
                   starts_with(term, '<'),
                   left(regexp_replace(term, '^<(http://rdf\.graph\.example/ns/)?', ''), -1),
                   term
               )
           ) AS ids,
           if(NOT contains(raw, '\'), raw, array_to_string(list_transform(
               regexp_extract_all(
                   raw,
                   '(?s)\\u[dD][89abAB][[:xdigit:]]{2}\\u[dD][c-fC-F][[:xdigit:]]{2}'
                   || '|\\u[[:xdigit:]]{4}|\\U[[:xdigit:]]{8}|\\.?|[^\\]+'
               ),
               lambda t: CASE
                   WHEN t[1] <> '\' OR t[2:] IN ('', chr(13), chr(8232), chr(8233)) THEN t
                   WHEN t = '\n' THEN chr(10)
                   WHEN t = '\t' THEN chr(9)
                   WHEN t = '\r' THEN chr(13)
                   WHEN t = '\u' THEN chr(0)
                   WHEN t = '\U' THEN chr(65533)
                   WHEN length(t) = 2 THEN t[2]
                   WHEN length(t) = 12
                       THEN chr(65536 + (('0x' || t[3:6])::INT - 55296) * 1024 + ('0x' || t[9:12])::INT - 56320)
                   WHEN ('0x' || t[3:])::BIGINT BETWEEN 55296 AND 57343 THEN chr(65533)
                   WHEN ('0x' || t[3:])::BIGINT > 1114111 THEN chr(65533)
                   ELSE chr(('0x' || t[3:])::INT) END
           ), '')) AS decoded
    FROM annotated
)
SELECT pos, s, p, o, ids[1] AS subject, ids[2] AS predicate, local_subject, local_predicate, kind, raw, decoded,
       if(kind = 'entity', ids[3], NULL) AS entity,
       CASE WHEN kind = 'literal'
                THEN replace(replace(replace(decoded, chr(1), ''), chr(13) || chr(10), chr(10)), chr(13), chr(10))
            WHEN kind <> 'invalid' THEN ids[3] END AS object,
       if(starts_with(annotation, '@'), annotation[2:], NULL) AS lang,
       annotation, ids[4] AS datatype
FROM decoded
