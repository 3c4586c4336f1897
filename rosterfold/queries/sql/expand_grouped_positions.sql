-- uses: roles_2
SELECT * EXCLUDE (is_grouped) RENAME (row_id AS row_no)
FROM roles_2
WHERE is_grouped = (position_no > 0)
