-- uses: canonical
SELECT array_to_string(source_systems, ',') AS sources, primary_portfolio, count(*) AS records,
    count(DISTINCT linkedin_id) AS people, count(years_of_experience) AS dated_records,
    round(sum(years_of_experience), 1) AS total_years, total_years / dated_records AS avg_years
FROM canonical
GROUP BY sources, primary_portfolio
