SELECT
    path,
    'https://docs.example.org/'
        || CASE WHEN string_split(path, '/')[-1] = 'index.md' THEN left(path, -8) ELSE left(path, -3) || '/' END AS url,
    trim(regexp_extract(content, '(?m)^# ([^\n]+)', 1), $space) AS page_title
FROM page_texts
