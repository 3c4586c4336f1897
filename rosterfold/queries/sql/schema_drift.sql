-- uses: delivered_files, kinds
WITH deliveries AS (
    SELECT delivery_date, nullif(sum(len(docs)), 0) AS records,
        lag(delivery_date) OVER (ORDER BY delivery_date) AS previous_date,
        lag(records) OVER (ORDER BY delivery_date) AS previous_records
    FROM delivered_files GROUP BY delivery_date
), found AS (
    SELECT delivery_date AS day, field.key AS field, nullif(kind, 'NoneType') AS kind
    FROM (SELECT delivery_date, unnest(docs) AS doc FROM delivered_files), json_each(doc) AS field, kinds
    WHERE kinds.type = field.type AND fits = (try_cast(concat(field.value) AS BIGINT) IS NOT NULL)
)
SELECT delivery_date, field,
    list_sort(list_distinct(list(if(day = delivery_date, kind, NULL)))) AS types,
    list_sort(list_distinct(list(if(day = previous_date, kind, NULL)))) AS previous_types,
    CASE
        WHEN min(day) = delivery_date THEN 'added'
        WHEN max(day) < delivery_date THEN 'removed'
        WHEN types <> previous_types AND len(types) * len(previous_types) > 0 THEN 'retyped'
        ELSE 'none'
    END AS drift,
    count(kind) FILTER (day = delivery_date) / records AS filled_rate,
    count(kind) FILTER (day = previous_date) / previous_records AS previous_filled_rate
FROM deliveries JOIN found ON day IN (delivery_date, previous_date)
WHERE previous_date IS NOT NULL
GROUP BY delivery_date, field, records, previous_records
