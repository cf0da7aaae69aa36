SELECT
    path AS source_path,
    CASE
        WHEN content IS NULL THEN 'unreadable'
        WHEN NOT json_valid(content) OR regexp_matches(content, $lax_json) THEN 'invalid_json'
        WHEN NOT ltrim(content, $space) ^@ '{' THEN 'not_object'
    END AS reason,
    length(content)::INT AS content_chars
FROM ticket_files
WHERE ends_with(path, '.json') AND reason IS NOT NULL
