SELECT code AS property_code, summary.*
FROM (SELECT DISTINCT property_code AS code FROM export_lines WHERE regexp_full_match(property_code, '[0-9]+')),
LATERAL (
    WITH source AS (
        SELECT * FROM $parsed_lines WHERE property_code = code AND starts_with(shard_name, 'events_')
    )
    SELECT * FROM $web_vitals_summary
) AS summary
