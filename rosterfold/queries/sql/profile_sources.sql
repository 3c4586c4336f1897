-- uses: field_profiles
SELECT * EXCLUDE (kinds, records) FROM field_profiles
