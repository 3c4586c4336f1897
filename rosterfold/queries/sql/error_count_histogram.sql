-- uses: canonical
SELECT len(errors)::INT AS error_count, count(*) AS records FROM canonical GROUP BY ALL
