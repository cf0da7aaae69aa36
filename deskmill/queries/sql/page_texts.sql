-- The markdown pages, with one kind of line end.
SELECT path, regexp_replace(content, '\r\n?', E'\n', 'g') AS content
FROM doc_files
WHERE ends_with(path, '.md')
    AND content IS NOT NULL
    AND NOT list_has_any(string_split(path, '/'), ['images', 'img', 'stylesheets'])
