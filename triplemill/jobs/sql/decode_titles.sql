-- uses: titles
SELECT pos, id, title AS name FROM titles
