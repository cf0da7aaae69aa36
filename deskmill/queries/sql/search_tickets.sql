SELECT search_id, shard, line_no, incident_number, short_description
FROM search_conditions
JOIN search_index ON [] = list_filter(conditions, lambda condition: NOT contains(
    CASE
        WHEN condition.field IN ('incident_number', 'incident', 'number') THEN lower(incident_number)
        WHEN condition.field IN ('sys_id', 'sysid') THEN lower(sys_id)
        WHEN condition.field = 'state' THEN lower(state)
        WHEN condition.field = 'category' THEN lower(category)
        WHEN condition.field = 'subcategory' THEN lower(subcategory)
        WHEN condition.field IN ('u_resource', 'resource') THEN lower(u_resource)
        WHEN condition.field IN ('close_code', 'closecode') THEN lower(close_code)
        WHEN condition.field IN ('source_path', 'source', 'path') THEN lower(source_path)
        ELSE search_blob
    END,
    concat(condition.value, condition.whole)
))
