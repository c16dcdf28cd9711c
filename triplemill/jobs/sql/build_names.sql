-- uses: names
SELECT id, name FROM names
