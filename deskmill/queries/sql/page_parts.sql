-- Each page's introduction (part 1) and sections with their markup, and the whole page as part 0.
SELECT path, 0 AS part, NULL AS heading, content AS markup FROM page_texts
UNION ALL
SELECT
    path,
    part,
    trim(headings[part - 1], $space),
    CASE WHEN part = 1 THEN regexp_replace(body, '(?m)^# [^\n]+', '') ELSE body END
FROM (
    SELECT path, headings, unnest(bodies) AS body, generate_subscripts(bodies, 1) AS part
    FROM (
        SELECT
            path,
            regexp_extract_all(E'\n' || content, '\n## ([^\n]+)', 1) AS headings,
            list_transform(
                string_split_regex(E'\n' || content, '\n## [^\n]+'),
                lambda body, part: CASE WHEN part <= len(headings) THEN body || E'\n' ELSE body END
            ) AS bodies
        FROM page_texts
    )
)
