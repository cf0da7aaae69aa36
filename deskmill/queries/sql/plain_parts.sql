-- The parts of each page without their markup.
SELECT
    path, part, heading,
    regexp_replace(markup, '(?s)!\[.*?\]\(.*?\)', '', 'g') AS no_images,
    regexp_replace(no_images, '\[([^\]]+)\]\([^\)]+\)', '\1', 'g') AS no_links,
    regexp_replace(no_links, '(?s)<!--.*?-->', '', 'g') AS no_comments,
    regexp_replace(no_comments, '(?m)^[!?]{3}\+?[' || $space || ']+[\pL\pN_][^\n]*', '', 'g') AS no_admonitions,
    regexp_replace(no_admonitions, '\{[^}\n]+\}', '', 'g') AS no_attributes,
    regexp_replace(no_attributes, '(?m)^#{1,6}[' || $space || ']+', '', 'g') AS no_heading_marks,
    regexp_replace(no_heading_marks, '\*{1,3}([^*\n]+)\*{1,3}', '\1', 'g') AS no_emphasis,
    trim(regexp_replace(no_emphasis, '\n{3,}', E'\n\n', 'g'), $space) AS plain
FROM page_parts
