-- Every slug with the smallest one that it can reach through shared member numbers.
-- uses: people
WITH RECURSIVE seen AS (SELECT DISTINCT linkedin_id, number FROM people WHERE linkedin_id <> ''),
links AS (SELECT a.linkedin_id AS slug, b.linkedin_id AS other FROM seen a JOIN seen b USING (number)),
reach AS (
    SELECT linkedin_id, linkedin_id AS slug FROM seen
    UNION
    SELECT linkedin_id, other FROM reach JOIN links USING (slug)
)
SELECT linkedin_id, min(slug) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY linkedin_id
