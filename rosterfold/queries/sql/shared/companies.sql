-- One row per company that source 1 mentions.
WITH mentions AS (
    SELECT c.companyid AS company_id, c.companyname AS company_name, c.company.headcount,
        c.company.industry, c.company.financingstatus AS financing_status, linkedinid,
        row_number() OVER (ORDER BY lastupdated DESC NULLS LAST, line_no DESC, place) AS standing
    FROM raw_source_1, unnest(experiencelist) WITH ORDINALITY AS listed(c, place)
    WHERE c.companyid IS NOT NULL
)
SELECT company_id,
    arg_min(COLUMNS(['company_name', 'headcount', 'industry', 'financing_status']), standing),
    count(DISTINCT linkedinid) AS people
FROM mentions
GROUP BY company_id
