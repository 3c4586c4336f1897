-- uses: certificates
SELECT * EXCLUDE (meta) RENAME (row_id AS row_no),
    try_strptime(regexp_extract(meta, '^Issued ([A-Za-z]+ \d{4})( |$)', 1), ['%b %Y', '%B %Y'])::DATE
        AS issued_month
FROM certificates
