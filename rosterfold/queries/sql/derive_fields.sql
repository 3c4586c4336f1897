-- uses: canonical
SELECT linkedin_id, headline, primary_portfolio, years_of_experience,
    'v1: headline_keywords + experience_date_math' AS computation_method
FROM canonical
