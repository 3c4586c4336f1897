-- uses: canonical
SELECT md5(linkedin_id) AS canonical_id, linkedin_id,
    struct_pack(full_name, first_name, last_name, headline, about) AS identity,
    [
        {source_system: s.source_system, full_name: s.full_name, headline: s.headline,
            about: s.about, last_updated: s.last_updated}
        FOR s IN [one, two] IF s IS NOT NULL
    ] AS identity_sources,
    {display_string: display_string, country: one.country, region: one.region, locality: locality,
        country_code: two.country_code, location_ids: coalesce(one.location_ids, [])} AS location,
    struct_pack(connections, followers,
        metrics_as_of := greatest(one.last_updated, two.last_updated, to_timestamp(0))
    ) AS social_metrics,
    experience, education, certifications, skills, one.computed_signals,
    {primary_portfolio: NULL::VARCHAR, years_of_experience: NULL::DOUBLE,
        computation_method: NULL::VARCHAR} AS derived_fields,
    {source_systems: source_systems, source_1_id: one.source_id, source_2_id: two.source_id,
        source_1_last_updated: one.last_updated, source_2_last_updated: two.last_updated,
        first_seen_at: TIMESTAMPTZ '2026-02-05 12:00:00+00',
        last_merged_at: TIMESTAMPTZ '2026-02-05 12:00:00+00', record_version: 1::BIGINT} AS provenance,
    {doc_id: linkedin_id, last_synced_at: NULL::TIMESTAMPTZ, sync_hash: NULL::VARCHAR} AS sync_metadata,
    errors AS normalization_errors
FROM canonical
