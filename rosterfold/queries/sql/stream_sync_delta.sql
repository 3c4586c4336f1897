-- uses: sent_values
SELECT linkedin_id AS doc_id, if(served.doc_id IS NULL, 'insert', 'update') AS action,
    list(field ORDER BY field_no) AS changed_fields, list(value ORDER BY field_no) AS new_values
FROM (SELECT linkedin_id, field_no, field, arg_min(value, standing) AS value FROM sent_values GROUP BY ALL)
LEFT JOIN served_documents AS served ON served.doc_id = linkedin_id
WHERE value IS DISTINCT FROM (to_json(served) ->> field)
GROUP BY ALL
