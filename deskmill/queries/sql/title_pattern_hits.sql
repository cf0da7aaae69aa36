SELECT
    rule_set,
    pattern,
    coalesce(sum(records), 0)::BIGINT AS matched,
    coalesce(list(title ORDER BY records DESC, title) FILTER (title IS NOT NULL), [])[:3] AS top_titles
FROM (SELECT rule_set, unnest(patterns) AS pattern FROM field_rules)
LEFT JOIN (
    SELECT short_description AS title, count(*) AS records FROM tidy_tickets WHERE title <> '' GROUP BY title
) ON regexp_matches(title, pattern, 'i')
GROUP BY rule_set, pattern
