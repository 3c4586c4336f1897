-- uses: canonical
SELECT linkedin_id, count(DISTINCT one.row_id) AS source_1_rows,
    count(DISTINCT two.row_id) AS source_2_rows, count(*) AS canonical_rows
FROM canonical
GROUP BY linkedin_id
HAVING canonical_rows > 1
