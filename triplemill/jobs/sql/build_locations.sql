-- uses: locations
SELECT * FROM locations
