SELECT
    record_id,
    thread,
    (row_number() OVER (PARTITION BY record_id, thread ORDER BY age DESC) - 1)::INT AS position,
    cleaned AS text
FROM thread_entries
WHERE cleaned <> ''
