-- uses: people
SELECT * FROM people
