WITH manifest AS (
    SELECT delivery_date, dense_rank() OVER (ORDER BY delivery_date) AS place, file_name, modified_at,
        strlen(file_text) AS bytes
    FROM source_2_files
    QUALIFY 1 = row_number() OVER (
        PARTITION BY delivery_date, file_name ORDER BY modified_at DESC, file_path DESC
    )
)
SELECT days.delivery_date, coalesce(now.file_name, was.file_name) AS file_name,
    now.bytes AS size_bytes, was.bytes AS previous_bytes, now.modified_at,
    was.modified_at AS previous_modified_at,
    100 * (now.bytes - was.bytes) / nullif(was.bytes, 0) AS size_change_pct,
    CASE
        WHEN was.file_name IS NULL THEN 'added'
        WHEN now.file_name IS NULL THEN 'missing'
        WHEN now.modified_at <= was.modified_at THEN 'stale'
        ELSE 'renewed'
    END AS status
FROM manifest AS now
FULL JOIN manifest AS was ON now.place = was.place + 1 AND now.file_name = was.file_name
JOIN (SELECT DISTINCT delivery_date, place FROM manifest WHERE place > 1) AS days
    ON days.place = coalesce(now.place, was.place + 1)
