WITH data AS (
    SELECT line_no, regexp_extract(line, '[^ \t]+') AS subject
    FROM (SELECT row_number() OVER (ORDER BY pos) AS line_no, line FROM dump_lines)
    WHERE NOT starts_with(line, '#') AND regexp_matches(line, '[^ \t\n\v\f\r]')
), judged AS (
    SELECT *, line_no > min(line_no) OVER (PARTITION BY subject)
              AND subject <> lag(subject) OVER (ORDER BY line_no) AS violation
    FROM data
)
SELECT CASE WHEN count(*) = 0 THEN 'empty' WHEN bool_or(violation) THEN 'not_sorted' ELSE 'sorted' END AS status,
       count(*) AS triples, min(line_no) FILTER (violation) AS line_no,
       arg_min(subject, line_no) FILTER (violation) AS subject
FROM judged
