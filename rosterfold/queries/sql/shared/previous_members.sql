-- For each snapshot, the people of the one before, and whether they are now lost.
-- uses: calendar, members
SELECT calendar.snapshot_id, was.* EXCLUDE (snapshot_id), now.row_id IS NULL AS is_lost
FROM calendar
JOIN members AS was ON was.snapshot_id = previous_id
LEFT JOIN members AS now ON now.snapshot_id = calendar.snapshot_id AND now.linkedin_id = was.linkedin_id
