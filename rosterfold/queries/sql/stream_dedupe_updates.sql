SELECT DISTINCT update_id, linkedin_id, source_system, last_updated, received_at,
    received_at > last_updated + INTERVAL 24 HOUR AS is_late
FROM profile_updates
