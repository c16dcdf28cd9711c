-- uses: statements, titles, redirects
WITH claims AS (
    SELECT DISTINCT regexp_extract(decoded, '(?s)^(.*)/', 1) AS namespace,
           string_split(decoded, '/')[-1] AS external_key, subject AS id
    FROM statements
    WHERE local_subject AND p = '<http://rdf.graph.example/ns/type.object.key>' AND contains(decoded, '/')
), followed AS (
    SELECT claims.*, coalesce(current_id, id) AS current_id
    FROM claims LEFT JOIN redirects USING (id) WHERE external_key <> ''
)
SELECT namespace, external_key, id,
       array_to_string(list_transform(
           regexp_extract_all(
               external_key, '\$[dD][89abAB][[:xdigit:]]{2}\$[dD][c-fC-F][[:xdigit:]]{2}|\$[[:xdigit:]]{4}|\$|[^$]+'
           ),
           lambda t: CASE
               WHEN t[1] <> '$' OR t = '$' THEN t
               WHEN length(t) = 10
                   THEN chr(65536 + (('0x' || t[2:5])::INT - 55296) * 1024 + ('0x' || t[7:10])::INT - 56320)
               WHEN ('0x' || t[2:])::INT BETWEEN 55296 AND 57343 THEN chr(65533)
               ELSE chr(('0x' || t[2:])::INT) END
       ), '') AS decoded_key,
       current_id, nullif(name, '') AS name,
       count(DISTINCT current_id) OVER (PARTITION BY namespace, external_key) AS owners
FROM followed
LEFT JOIN (SELECT id AS current_id, arg_min(title, pos) AS name FROM titles GROUP BY id) USING (current_id)
