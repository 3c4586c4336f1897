-- What write_partitioned reports, apart from the number of files.
SELECT snapshot_date AS merge_date, count(*) AS row_count, count(DISTINCT linkedin_id) AS people,
    min(linkedin_id) AS min_key, max(linkedin_id) AS max_key
FROM people_snapshots LEFT JOIN snapshot_catalog USING (snapshot_id)
GROUP BY ALL
