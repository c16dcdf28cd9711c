-- uses: triples, rules
WITH hits AS (
    SELECT list_name, rule, n
    FROM rules JOIN (SELECT p, count(*) AS n FROM triples GROUP BY p)
        ON if(list_name IN ('people', 'locations', 'media'), starts_with(p, '<' || rule), p = term)
)
SELECT list_name, rule, coalesce(sum(n), 0)::BIGINT AS triples, count(n) AS predicates
FROM rules LEFT JOIN hits USING (list_name, rule) GROUP BY list_name, rule
