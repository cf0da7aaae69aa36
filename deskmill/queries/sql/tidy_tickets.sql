-- The ticket records with their incident fields as trimmed columns.
SELECT
    record_id, source_path, loaded_at, discussions,
    trim(coalesce(COLUMNS(* EXCLUDE (record_id, source_path, loaded_at, discussions)), ''), $space)
FROM (
    SELECT
        record_id, source_path, loaded_at, discussions,
        coalesce(nullif(incident_fields.number, ''), metadata.incident_number) AS incident_number,
        coalesce(nullif(incident_fields.sys_id, ''), metadata.sys_id) AS sys_id,
        incident_fields.* EXCLUDE (number, sys_id)
    FROM ticket_records
)
