-- The issues of the paths with at most one dot, with the order of their rules.
-- uses: field_profiles
SELECT source, path, issue, severity, metric, records AS sample_size, rule_no
FROM field_profiles, LATERAL (VALUES
    (1, 'HIGH_NULL_RATE', null_rate > 0.5, if(null_rate >= 0.9, 'HIGH', 'MEDIUM'), null_rate),
    (2, 'HIGH_EMPTY_RATE', empty_rate > 0.3, 'MEDIUM', empty_rate),
    (3, 'TYPE_INCONSISTENCY', len(kinds) > 1 AND 'NoneType' NOT IN kinds, 'HIGH', len(kinds)),
    (4, 'SPARSE_FIELD', present_rate < 0.5, 'LOW', present_rate)
) AS rules(rule_no, issue, raised, severity, metric)
WHERE raised AND path NOT LIKE '%.%.%'
