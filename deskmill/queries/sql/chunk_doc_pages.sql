SELECT
    path,
    (row_number() OVER (PARTITION BY path ORDER BY part) - 1)::INT AS position,
    url,
    page_title,
    coalesce(heading, page_title) AS section_heading,
    left(concat_ws(' — ', page_title, heading) || E'\n\n' || plain, 3000) AS text
FROM plain_parts
JOIN doc_page_catalog USING (path)
WHERE part > 0 AND length(plain) >= CASE WHEN part = 1 THEN 81 ELSE 40 END
