SELECT
    record_id, trim(source_path, $space) AS source_path, incident_number, sys_id,
    state, category, subcategory, u_resource, short_description, close_code
FROM tidy_tickets
