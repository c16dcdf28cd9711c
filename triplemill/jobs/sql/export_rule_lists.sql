-- uses: rules
SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY first_line) AS line_no,
       CASE WHEN list_name = 'exclude' THEN term
            WHEN list_name IN ('people', 'locations', 'media') THEN '<' || rule
            ELSE rule END AS line
FROM rules
