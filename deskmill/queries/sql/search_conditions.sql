-- Each saved search as a list of what must occur, and under which name the field is given.
SELECT
    search_id,
    lower(regexp_replace(replace(query_text, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS lowered,
    list_transform(
        regexp_extract_all(coalesce(lowered, ''), '[^' || $space || ']+'),
        lambda token: regexp_extract(token, '^(?:([^:]+):)?(.*[^:])$|(.*)', ['field', 'value', 'whole'])
    ) AS conditions
FROM saved_searches
