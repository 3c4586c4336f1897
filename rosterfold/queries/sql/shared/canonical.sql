-- The canonical records, flat, with the staged row of each source as one and two.
-- uses: staged, keywords
WITH pairs AS (
    SELECT linkedin_id, one, two, if(one.last_updated >= two.last_updated, NULL, two) AS newer
    FROM (SELECT linkedin_id, staged AS one FROM staged WHERE source_system = 'source_1')
    FULL JOIN (SELECT linkedin_id, staged AS two FROM staged WHERE source_system = 'source_2')
        USING (linkedin_id)
), merged AS (
    SELECT *,
        ifnull(one.full_name, two.full_name) AS full_name,
        ifnull(one.first_name, two.first_name) AS first_name,
        ifnull(one.last_name, two.last_name) AS last_name,
        ifnull(one.headline, two.headline) AS headline,
        ifnull(one.about, two.about) AS about,
        ifnull(one.display_string, two.display_string) AS display_string,
        ifnull(one.locality, two.locality) AS locality,
        ifnull(newer.connections, one.connections) AS connections,
        ifnull(newer.followers, one.followers) AS followers,
        list_concat(one.errors, two.errors) AS errors,
        list_sort(list_distinct(coalesce(one.skills, []))) AS skills,
        list_sort(list_distinct([one.source_system, two.source_system])) AS source_systems,
        coalesce(two.certifications, []) AS certifications,
        coalesce((
            SELECT list(j ORDER BY j.experience_id, j.company_name NULLS FIRST,
                j.company_linkedin_id NULLS FIRST, j.title NULLS FIRST, j.start_date NULLS FIRST,
                j.end_date NULLS FIRST, j.location NULLS FIRST, j.description NULLS FIRST,
                j.is_current, j.source_system)
            FROM unnest(list_distinct(list_concat(one.experience, two.experience))) AS listed(j)
        ), []) AS experience,
        coalesce((
            SELECT list(s ORDER BY s.education_id, s.institution_name NULLS FIRST,
                s.degree NULLS FIRST, s.field_of_study NULLS FIRST, s.start_date NULLS FIRST,
                s.end_date NULLS FIRST, s.source_system)
            FROM unnest(list_distinct(list_concat(one.education, two.education))) AS listed(s)
        ), []) AS education
    FROM pairs
)
SELECT *,
    coalesce(
        (SELECT arg_min(label, precedence) FROM keywords WHERE contains(lower(headline), keyword)),
        'Other'
    ) AS primary_portfolio,
    round(list_sum(list_transform(
        experience, lambda j: coalesce(j.end_date, DATE '2026-02-05') - j.start_date
    ))::DOUBLE / 365.25, 1) + 0.0 AS years_of_experience
FROM merged
