-- uses: statements, titles
SELECT id, arg_min(raw, pos) AS title FROM titles JOIN statements USING (pos) GROUP BY id
