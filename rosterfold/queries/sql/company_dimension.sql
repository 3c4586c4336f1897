-- uses: companies
SELECT * FROM companies
