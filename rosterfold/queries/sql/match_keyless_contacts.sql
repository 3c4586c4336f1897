-- DuckDB counts edits in bytes, so the characters of each pair are first mapped to single bytes.
-- uses: contacts
WITH pairs AS (
    SELECT contact_id, linkedinid,
        [nullif(lower(trim(n, ' ')), '') FOR n IN [given_name, firstname, family_name, lastname]] AS names,
        list_distinct(string_split(array_to_string(names, ''), '')) AS alphabet,
        [
            array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(n, '')], '')
            FOR n IN names
        ] AS plain,
        [levenshtein(plain[1], plain[2]), levenshtein(plain[3], plain[4])] AS edits
    FROM contacts
    JOIN (SELECT *, unnest(experiencelist).companyname AS company FROM raw_source_1)
        ON nullif(lower(trim(employer, ' ')), '') = lower(trim(company, ' '))
    WHERE linkedin_id IS NULL AND linkedinid <> ''
), matches AS (
    SELECT contact_id, linkedinid AS linkedin_id, min(list_max(edits))::INT AS distance
    FROM pairs
    WHERE list_count(names) = 4 AND list_min(edits) = 0 AND list_max(edits) <= 2
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY contact_id ORDER BY distance) = 1 AS is_best FROM matches
