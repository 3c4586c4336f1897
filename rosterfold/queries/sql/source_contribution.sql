-- uses: newest_of_three
WITH offers AS (
    SELECT field, source_system,
        row_number() OVER by_trust = 1 AS wins,
        text <> first(text) OVER by_trust AS differs,
        count(*) OVER (PARTITION BY linkedin_id, field) = 1 AS is_alone
    FROM newest_of_three
    UNPIVOT (text FOR field IN (
        full_name, first_name, last_name, headline, about, display_string, country, locality,
        country_code
    ))
    WINDOW by_trust AS (PARTITION BY linkedin_id, field ORDER BY source_system)
)
SELECT field, source_system, count(*) AS offered, count(*) FILTER (wins) AS supplied,
    count(*) FILTER (differs) AS overruled, count(*) FILTER (is_alone) AS only_source
FROM offers
GROUP BY field, source_system
