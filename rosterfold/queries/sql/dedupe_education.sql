-- uses: schools
SELECT source_system, row_id, school_no, linkedin_id, institution_name, field_of_study,
    arg_min(degree, (source_system, -row_id, school_no)) OVER same AS degree, start_date, end_date,
    count(*) OVER same AS copies, count(DISTINCT source_system) OVER same = 2 AS in_both
FROM schools
WINDOW same AS (PARTITION BY linkedin_id, ifnull(institution_name, ''), ifnull(field_of_study, ''))
QUALIFY row_number() OVER (same ORDER BY source_system, row_id DESC, school_no) = 1
