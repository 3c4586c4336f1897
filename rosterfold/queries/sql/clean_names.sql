-- uses: people, records_2
SELECT row_id AS row_no, name.*
FROM people
JOIN records_2 USING (row_id), unnest([
    {field: 'full_name', raw_value: json_value(doc, '$.name') ->> '$', cleaned_value: full_name},
    {
        field: 'first_name', raw_value: json_value(doc, '$.first_name') ->> '$',
        cleaned_value: first_name
    },
    {
        field: 'last_name', raw_value: json_value(doc, '$.last_name') ->> '$',
        cleaned_value: last_name
    }
]) AS names(name)
WHERE source_system = 'source_2' AND name.raw_value <> name.cleaned_value
