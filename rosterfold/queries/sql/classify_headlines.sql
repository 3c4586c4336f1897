-- uses: keywords
SELECT line_no, coalesce(arg_min(label, precedence), 'Other') AS primary_portfolio
FROM raw_source_1 LEFT JOIN keywords ON contains(lower(headline), keyword)
GROUP BY line_no
