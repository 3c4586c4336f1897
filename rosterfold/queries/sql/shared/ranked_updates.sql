-- The distinct keyed updates; standing 1 is a person's best.
SELECT *, row_number() OVER (
    PARTITION BY linkedin_id ORDER BY last_updated DESC NULLS LAST, source_system, update_id DESC
) AS standing
FROM (SELECT DISTINCT * FROM profile_updates WHERE linkedin_id IS NOT NULL)
