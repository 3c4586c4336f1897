-- uses: keywords, canonical
SELECT rule_id, checked, violations,
    violations = 0 OR (rule_id = 'name_null_rate' AND 100 * violations < checked) AS passed
FROM (
    SELECT count(*) AS checked, checked - count(full_name) AS name_null_rate,
        checked - count(DISTINCT linkedin_id) AS unique_keys,
        count(*) FILTER (primary_portfolio NOT IN (SELECT label FROM keywords UNION SELECT 'Other'))
            AS known_portfolio,
        count(*) FILTER (years_of_experience NOT BETWEEN 0 AND 70) AS sane_years,
        count(*) FILTER (connections < 0 OR followers < 0) AS sane_counts
    FROM canonical
) UNPIVOT (
    violations FOR rule_id IN (name_null_rate, unique_keys, known_portfolio, sane_years, sane_counts)
)
