-- The jobs of both sources' keyed records.
-- uses: roles_2
SELECT * EXCLUDE (is_grouped, position_no) FROM roles_2 WHERE position_no = 0
UNION ALL
SELECT line_no, (row_number() OVER (PARTITION BY line_no ORDER BY company_no, place))::INT,
    linkedinid,
    md5(concat(c.companyid, p.title, strftime(timezone('UTC', p.startdate), '%Y-%m-%d %H:%M:%S+00'))),
    c.companyname, c.companyid, p.title, timezone('UTC', p.startdate)::DATE,
    timezone('UTC', p.enddate)::DATE, p.location, p.description, p.enddate IS NULL, 'source_1'
FROM raw_source_1,
    unnest(experiencelist) WITH ORDINALITY AS companies(c, company_no),
    unnest(c.positionlist) WITH ORDINALITY AS positions(p, place)
WHERE linkedinid IS NOT NULL
