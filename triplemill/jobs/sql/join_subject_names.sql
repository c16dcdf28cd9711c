-- uses: statements, titles
SELECT pos, subject, subject_name
FROM statements LEFT JOIN (SELECT id, arg_min(title, pos) AS subject_name FROM titles GROUP BY id) ON id = subject
