-- Each lookup with every record that has its number, or with nulls if none has.
SELECT lookup_id, incident_number, shard, line_no, source_path
FROM (SELECT lookup_id, trim(coalesce(incident_number, ''), $space) AS incident_number FROM incident_lookups)
LEFT JOIN (
    SELECT
        shard,
        line_no,
        trim(coalesce(filled['source_path'], ''), $space) AS source_path,
        coalesce(filled['incident_fields.number'], filled['metadata.incident_number'], filled['incident_number']) AS n,
        nullif(trim(n, $space), '') AS incident_number
    FROM shard_records
) USING (incident_number)
