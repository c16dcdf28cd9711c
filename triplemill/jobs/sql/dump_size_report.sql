-- uses: triples, rules
WITH excluded AS (
    SELECT * FROM rules WHERE list_name = 'exclude'
), sized AS (
    SELECT rule, strlen(dump_lines.line) + 1 AS size
    FROM dump_lines LEFT JOIN triples USING (pos) LEFT JOIN excluded ON p = term
), sections AS (
    SELECT 'excluded' AS section, rule, count(size) AS lines, sum(size) AS bytes
    FROM excluded LEFT JOIN sized USING (rule) GROUP BY rule
    UNION ALL SELECT 'kept', NULL, count(*), sum(size) FROM sized WHERE rule IS NULL
    UNION ALL SELECT 'total', NULL, count(*), sum(size) FROM sized
)
SELECT section, rule, lines, coalesce(bytes, 0)::BIGINT AS bytes,
       lines / nullif((SELECT count(*) FROM dump_lines), 0) AS share
FROM sections
