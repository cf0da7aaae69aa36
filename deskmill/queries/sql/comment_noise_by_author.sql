SELECT
    author,
    count(*) AS entries,
    count(*) FILTER (cleaned IS NULL) AS noise,
    count(*) FILTER (cleaned = '') AS emptied,
    count(*) FILTER (cleaned <> '') AS kept,
    sum(length(raw))::BIGINT AS raw_chars,
    coalesce(sum(length(cleaned)), 0)::BIGINT AS kept_chars
FROM thread_entries
GROUP BY author
