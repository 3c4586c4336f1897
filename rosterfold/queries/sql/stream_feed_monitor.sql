SELECT source_system, timezone('UTC', received_at)::DATE AS received_on, count(*) AS row_count,
    row_count - count(linkedin_id) AS null_keys, row_count - count(last_updated) AS undated,
    count(*) FILTER (received_at > last_updated + INTERVAL 24 HOUR) AS late_rows,
    max(epoch_us(received_at) - epoch_us(last_updated)) / 3600000000 AS max_delay_hours,
    1000 * null_keys >= row_count AS key_alert
FROM profile_updates
GROUP BY source_system, received_on
