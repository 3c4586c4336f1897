-- uses: contacts
SELECT contact_id, number AS linkedin_num_id, connections, last_updated, list_filter([
    {field: 'linkedin_num_id', error: 'INVALID_INT64', raw_value: if(number IS NULL, member_number, NULL)},
    {field: 'connections', error: 'INVALID_INT64', raw_value: if(connections IS NULL, network_size, NULL)},
    {field: 'last_updated', error: 'INVALID_TIMESTAMP',
        raw_value: if(last_updated IS NULL, refreshed_at, NULL)}
], lambda e: e.raw_value IS NOT NULL) AS normalization_errors
FROM contacts
