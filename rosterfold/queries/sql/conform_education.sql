-- uses: schools
SELECT * FROM schools
