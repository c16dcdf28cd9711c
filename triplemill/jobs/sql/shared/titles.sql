-- uses: statements
SELECT pos, subject AS id,
       replace(coalesce(array_to_string(list_transform(
           regexp_extract_all(
               decoded, '\$[dD][89abAB][[:xdigit:]]{2}\$[dD][c-fC-F][[:xdigit:]]{2}|\$[[:xdigit:]]{4}|\$|[^$]+'
           ),
           lambda t: CASE
               WHEN t[1] <> '$' OR t = '$' THEN t
               WHEN length(t) = 10
                   THEN chr(65536 + (('0x' || t[2:5])::INT - 55296) * 1024 + ('0x' || t[7:10])::INT - 56320)
               WHEN ('0x' || t[2:])::INT BETWEEN 55296 AND 57343 THEN chr(65533)
               ELSE chr(('0x' || t[2:])::INT) END
       ), ''), ''), '_', ' ') AS title
FROM statements
WHERE p = '<http://rdf.graph.example/key/wiki.en_title>' AND local_subject AND kind = 'literal'
