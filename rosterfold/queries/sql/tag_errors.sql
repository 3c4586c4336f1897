-- uses: people
SELECT source_system, row_id, linkedin_id, place::INT AS error_no, e.field, e.error, e.raw_value
FROM people, unnest(errors) WITH ORDINALITY AS listed(e, place)
