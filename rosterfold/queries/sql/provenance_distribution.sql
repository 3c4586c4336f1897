-- uses: canonical
SELECT array_to_string(source_systems, ',') AS sources, count(*) AS records FROM canonical GROUP BY ALL
