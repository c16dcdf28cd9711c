-- uses: statements, rules
SELECT p AS predicate, count(*) AS triples, count(*) FILTER (is_dated) AS dated,
       min(raw) FILTER (is_dated AND raw <> '') AS first_date, max(raw) FILTER (is_dated AND raw <> '') AS last_date,
       p IN (SELECT term FROM rules WHERE list_name = 'dates') AS listed
FROM (
    SELECT p, raw, regexp_full_match(
        annotation, '\^\^<http://vocab\.example/XMLSchema#(date|dateTime|gYear|gYearMonth)>'
    ) AS is_dated
    FROM statements
)
GROUP BY p HAVING dated > 0
