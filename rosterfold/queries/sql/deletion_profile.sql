-- uses: previous_members, keywords
WITH described AS (
    SELECT *, avg(is_lost::INT) OVER (PARTITION BY snapshot_id) AS overall_loss_rate,
        (SELECT arg_min(label, precedence) FROM keywords WHERE contains(lower(headline), keyword)) AS label
    FROM previous_members
)
SELECT snapshot_id, dimension, segment, count(*) AS previous_people, count(*) FILTER (is_lost) AS lost,
    lost / previous_people AS loss_rate, overall_loss_rate
FROM described, LATERAL (VALUES
    ('country_code', country_code), ('source_system', source_system), ('company_name', company_name),
    ('portfolio', coalesce(label, 'Other'))
) AS segments(dimension, segment)
GROUP BY snapshot_id, dimension, segment, overall_loss_rate
