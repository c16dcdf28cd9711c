-- uses: redirects
SELECT * FROM redirects
